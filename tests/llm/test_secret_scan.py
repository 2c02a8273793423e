"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm import checksums
from reelmill.llm.secret_scan import SecretScanner, redact_secrets, with_secrets
from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_text

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secret",
        "TOKEN",
        "api_key",
        "apiKey",
        "to\u212aen",
        "\u017fecret",
        "p4ssword",
        "token=",
    ),
    *(
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "AKIA",
        "akia",
        "QRSTUVWX",
        "ABCDEF12",
        "0123456789ab",
        "deadbeefcafe",
        "é",
        "😀",
    ),
]


def reference_scan(text):
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_base_n(number, alphabet, length):
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(length))
    )


def make_fake_tokens():
    body = "MadeUpForThisTestOnly012345XYZ"
    key = bytes.fromhex("0488ade4") + bytes(range(74))
    checksum = encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)
    key_with_checksum = key + hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    return [
        ("github", f"ghp_{body}{checksum}"),
        ("npm", f"npm_{body}{checksum}"),
        (
            "wallet",
            encode_base_n(int.from_bytes(key_with_checksum), checksums.BASE58, 111),
        ),
        ("age", f"AGE-SECRET-KEY-1{6 * 'GFPYYSJZ'}GFPQ4EGAEX"),
    ]


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_prefiltered_scan_matches_reference_scan(text):
    assert [span[:3] for span in SecretScanner().spans(text)] == reference_scan(text)


@pytest.mark.parametrize(
    ("kind", "token"), make_fake_tokens(), ids=lambda value: value[:6]
)
def test_token_is_detected_only_with_valid_checksum(kind, token):
    assert [span[:3] for span in SecretScanner().spans(f"é {token}.")] == [
        (kind, 2, 2 + len(token))
    ]
    assert (
        SecretScanner().spans(
            token[:20] + ("Q" if token[20] != "Q" else "P") + token[21:]
        )
        == []
    )


def test_scans_long_edge_case_and_duplicate_documents(spark):
    long_text = f"{make_text(1, 200_000)} 😀 token = '{'ab12' * 10}'"
    texts = [*EDGE_CASE_TEXTS, long_text, "f" * 100_000, "token=token = abcdefgh"]
    corpus = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, "AKIA" + "Z" * 16)]
    actual = rows(with_secrets(documents(spark, corpus)).select("doc_id", "secrets"))
    assert [(i, [span[:3] for span in spans]) for i, spans in actual] == [
        (i, reference_scan(text)) for i, text in corpus
    ]
    assert rows(with_secrets(documents(spark, []))) == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    pem_block = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: made up\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----"
    docs_df = documents(
        spark,
        [
            (1, f"é token='X{'ab12' * 8}Y' and {pem_block}!"),
            (2, "a secret: no"),
            (3, None),
            (4, ""),
        ],
    )
    redacted_df = redact_secrets(docs_df, length_column="n_chars")
    expected = "é token='[REDACTED]' and [REDACTED]!"
    assert redacted_df.dtypes == docs_df.dtypes
    first_row, *other_rows = rows(redacted_df)
    assert (first_row[1], first_row[4]) == (
        expected,
        len(expected),
    ) and other_rows == rows(docs_df)[1:]
