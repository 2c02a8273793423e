"""Detect and redact credentials in text, in a single pass and without a shuffle.

An Aho-Corasick automaton finds the keywords of all rules at once. A rule's regex runs only at a keyword hit,
anchored at the keyword's start, and the match must then pass the rule's length or checksum validation.
"""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from reelmill.llm import checksums
from reelmill.llm.texts import text_or_empty


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. Every ``pattern`` match must start with one of ``keywords``; no keyword may contain another.

    The secret is the pattern's last capture group, or the whole match if it has none. A match whose secret is
    shorter than ``min_length`` or fails ``checksum`` is dropped, but no other match of the rule can start within it.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None

    def accepts(self, secret: str) -> bool:
        return len(secret) >= self.min_length and (
            self.checksum is None or self.checksum(secret)
        )


BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        checksum=checksums.has_crc32_suffix,
    ),
    SecretRule(
        "npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", checksum=checksums.has_crc32_suffix
    ),
    SecretRule(
        "wallet",
        ("xprv",),
        rf"xprv[{checksums.BASE58}]{{107}}",
        checksum=checksums.is_base58_checked,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}",
        checksum=checksums.is_bech32,
    ),
    SecretRule(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,40}-----",
    ),
)

SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("secret_start", pa.int32()),
        ]
    )
)

# The automaton scans a lowercased copy of the text with every hex digit mapped to "0", so a run of hex digits can be
# matched as an ordinary keyword. The regexes run on the original text and reject the resulting false positives.
_NORMALISATION_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else code for code in range(256)
).lower()


def _normalise_text(text: str) -> str:
    return (
        text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode("ascii")
    )


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int


class SecretScanner:
    """Scans text for secrets using rules compiled once per task."""

    def __init__(self, rules: Sequence[SecretRule] = RULES) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            for keyword in map(_normalise_text, rule.keywords):
                self._keywords.add_word(
                    keyword,
                    (*self._keywords.get(keyword, ()), (rule_idx, len(keyword))),
                )
        self._keywords.make_automaton()

    def spans(self, text: str) -> list[Span]:
        findings, resume_at = [], [0] * len(self._rules)
        for last_idx, keyword_hits in self._keywords.iter(_normalise_text(text)):
            for rule_idx, keyword_length in keyword_hits:
                start = last_idx + 1 - keyword_length
                rule = self._rules[rule_idx]
                if start >= resume_at[rule_idx] and (
                    match := self._patterns[rule_idx].match(text, start)
                ):
                    resume_at[rule_idx], secret_group = (
                        match.end(),
                        match.lastindex or 0,
                    )
                    if rule.accepts(match[secret_group]):
                        findings.append(
                            (
                                start,
                                rule_idx,
                                Span(
                                    rule.kind,
                                    start,
                                    match.end(),
                                    match.start(secret_group),
                                ),
                            )
                        )
        return [span for _, _, span in sorted(findings)]

    def redacted(self, text: str, placeholder: str) -> str | None:
        """Replace each run of overlapping secrets with one ``placeholder``. Return None if ``text`` has no secrets."""
        parts, position = [], 0
        for start, end in sorted(
            (span.secret_start, span.end) for span in self.spans(text)
        ):
            if start >= position:
                parts += [text[position:start], placeholder]
            position = max(position, end)
        return "".join([*parts, text[position:]]) if parts else None


def with_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add or replace the ``secrets`` column with every (kind, start, end, secret_start) span in the full ``text``.

    Offsets are zero-based code points, and ends are exclusive. Spans are ordered by start, then by rule; spans of
    the same kind never overlap. Null or empty text has no spans. Every row is scanned, including duplicates.
    """

    @F.arrow_udf(from_arrow_type(SPANS_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in batches:
            yield pa.array([scanner.spans(text.as_py()) for text in texts], SPANS_TYPE)

    return docs.withColumn("secrets", scan(text_or_empty()))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, keeping all rows and columns of ``docs``.

    Nulls and texts without secrets are unchanged. For redacted rows, ``length_column``, if present in ``docs``, is
    set to the new character count.
    """

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.redacted(text.as_py(), placeholder) for text in texts],
                pa.string(),
            )

    redacted = redact(text_or_empty())
    column_updates = {"text": F.coalesce(redacted, "text")}
    if length_column in docs.columns:
        column_updates[length_column] = F.coalesce(F.length(redacted), length_column)
    return docs.withColumns(column_updates)
