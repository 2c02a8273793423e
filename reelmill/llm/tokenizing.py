"""Tokenization with a ``tokenizers`` library file, caching each distinct word's token ids per worker process."""

import os
import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from reelmill.llm.texts import (
    list_offsets,
    lengths_to_offsets,
    find_indices,
    split_ranges_by_bytes,
    split_batches_by_bytes,
    utf8_bytes,
)

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 80 << 20

_ID_LIST_TYPE = pa.large_list(pa.uint32())

# UTF-8 lead bytes of all whitespace and control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]

_GAPS, _PUNCTUATION = b" \n", b'!"#$%&)*,.:;?'

# A plain word is an optional space, then Latin letters whose byte length is unchanged by lowercasing or Unicode composition.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(ord("À"), ord("ÿ") + 1)))
)
_PLAIN_WORD_PATTERN = f"^ ?[{_PLAIN_LETTERS}]+$"

_PROBE_TEXT = "It's one of the  2,048 cafés \n in  New York.\nIs it? \t(No, e.g. this.)\n\nYes: it is! "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise and pre-tokenize ``text`` into the words passed to the tokenizer's model."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return (
        [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        if tokenizer.pre_tokenizer
        else [text]
    )


def _build_plain_word_tokenizer(
    tokenizer: Tokenizer,
) -> tuple[Tokenizer, dict[int, str]]:
    """Return a tokenizer for plain words and the translation table to apply to its input.

    If normalisation and pre-tokenization only map plain words character by character, the table replaces both steps.
    Otherwise, or if an added token could match within plain words, return ``tokenizer`` itself and an empty table.
    """
    char_map = {
        ord(letter): "".join(_pre_tokenize(tokenizer, letter))
        for letter in _PLAIN_LETTERS
    }
    char_map[ord(" ")] = " " + "".join(_pre_tokenize(tokenizer, " a")).removesuffix(
        char_map[ord("a")]
    )
    char_map[ord("\n")] = " "
    probe = f" {_PLAIN_LETTERS * 3} {' '.join(_PLAIN_LETTERS)} {' '.join(map(''.join, pairwise(_PLAIN_LETTERS)))}"
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    may_match = any(token.replace(" ", "a").isalpha() for token in added_tokens)
    if may_match or probe.translate(char_map).split(" ")[1:] != _pre_tokenize(
        tokenizer, probe
    ):
        return tokenizer, {}
    plain_tokenizer = Tokenizer(tokenizer.model)
    plain_tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
    return plain_tokenizer, char_map


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)


def _id_lists_to_binary(id_lists: pa.Array) -> pa.Array:
    """Convert each id list to a single binary value, which Arrow copies much faster."""
    buffers = [
        None,
        pa.py_buffer(list_offsets(id_lists) * ID_TYPE.itemsize),
        pa.py_buffer(id_lists.values.to_numpy()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers)


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class WordwiseTokenizer:
    """A caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster on a corpus.

    Tokenizers that pre-tokenize into words start a new token at the whitespace before a word and at the punctuation
    after it. Texts are split at those boundaries, and only cache misses are passed to the library. If a probe text
    shows that splitting changes the token ids, whole texts are encoded instead.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        added_mask = _build_byte_mask("".join(added_tokens).encode())
        self._is_gap = _build_byte_mask(_GAPS) & ~added_mask
        self._is_punctuation = _build_byte_mask(_PUNCTUATION) & ~added_mask
        self._begins_word = ~_build_byte_mask(
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in added_tokens]
        )
        self._is_letter = _build_byte_mask(string.ascii_letters.encode())
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        self._letter_bytes = np.array(
            [len(token.removeprefix("Ġ").removesuffix(suffix)) for token in tokens]
        )
        self._plain_tokenizer, self._plain_spelling = _build_plain_word_tokenizer(
            self._tokenizer
        )
        self._forget()
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            self._is_gap = self._is_punctuation = _build_byte_mask(b"")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text's ids."""
        data, text_offsets = utf8_bytes(texts)
        candidates = np.flatnonzero(data[1:-1] <= max(_PUNCTUATION))
        prev_byte, curr_byte, next_byte = (
            data[shift:].take(candidates) for shift in range(3)
        )
        starts_word = self._is_gap.take(curr_byte) & self._begins_word.take(next_byte)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:][candidates] = starts_word | self._is_punctuation.take(
            curr_byte
        ) & self._is_letter.take(prev_byte)
        is_boundary[2:][candidates[starts_word & (curr_byte == ord("\n"))]] = True
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        _, offsets, ids = self._ids_of(words.dictionary).take(words.indices).buffers()
        offsets = (
            np.frombuffer(offsets, np.int64, len(bounds))[
                np.searchsorted(bounds, text_offsets)
            ]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(ids or b"", ID_TYPE, offsets[-1]), offsets

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        positions = find_indices(self._words, words)
        misses = np.flatnonzero(positions < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_plain = is_plain & self._is_gap[ord(" ")]
        cached, ids = [self._words], [self._ids]
        for indices, encode in (misses[is_plain], self._encode_joined), (
            misses[~is_plain],
            self._encode_each,
        ):
            positions[indices] = sum(map(len, cached)) + np.arange(len(indices))
            cached.append(words.take(indices))
            ids += [
                _id_lists_to_binary(encode(cached[-1][start:stop]))
                for start, stop in split_ranges_by_bytes(cached[-1], 1 << 17)
            ]
        self._words, self._ids = pa.concat_arrays(cached), pa.concat_arrays(ids)
        return self._ids.take(positions)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode plain words as one string, which halves the cost, and recover word boundaries from token lengths."""
        data, offsets = utf8_bytes(words)
        has_space = data[offsets[:-1]] == ord(" ")
        text = np.insert(data, offsets[:-1][~has_space], ord("\n")).tobytes().decode()
        ids = _encode_texts(
            self._plain_tokenizer, [text.translate(self._plain_spelling)]
        ).flatten()
        token_ends = lengths_to_offsets(self._letter_bytes[ids.to_numpy()])
        word_ends = offsets - lengths_to_offsets(has_space)
        bounds = np.searchsorted(token_ends, word_ends)
        if bounds[-1] != len(ids) or not np.array_equal(token_ends[bounds], word_ends):
            return self._encode_each(words)
        return pa.LargeListArray.from_arrays(bounds, ids)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        return _encode_texts(
            self._tokenizer, words.to_numpy(zero_copy_only=False).tolist()
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )


class BroadcastTokenizer:
    """A tokenizer file read on the driver and broadcast, which is safe because its size is independent of the corpus.

    Worker processes reuse the broadcast value across tasks, along with the loaded tokenizer and its cache.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        self._state: Broadcast = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )
        self._end_id = end_id

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield (doc_id, token ids) for each row, with the end-of-document id appended."""
        state = self._state.value
        if "tokenizer" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["tokenizer"] = WordwiseTokenizer(state["definition"])
        for batch in split_batches_by_bytes(batches, 6 << 20):
            ids, offsets = state["tokenizer"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], self._end_id).astype(ID_TYPE, copy=False)
            bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
            for doc_id, (start, stop) in zip(batch["doc_id"].to_pylist(), bounds):
                yield doc_id, ids[start:stop]
