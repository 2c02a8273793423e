import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from reelmill.llm import tokenizing
from reelmill.llm.packing import Packer, Piece, pack_documents
from reelmill.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from reelmill.llm.token_files import read_token_files, write_token_files
from reelmill.llm.tokenizing import WordwiseTokenizer, resolve_tokenizer_path
from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_text

FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\u0301",
        "'s",
        "'",
        "ll",
        "<",
        "!?",
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "word",
        "The",
        "ΟΔΟΣ",
        "é",
        "123",
        "😀",
        "漢字",
        "かな",
        "\x00",
    ),
    *(".", ",", ".)", '"', "*", "\r", "x"),
]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def serialize_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    ("name", "prefix"),
    [("byte_bpe_50k", ""), ("word_bpe_49k", ""), ("byte_bpe_50k", "_")],
)
def test_wordwise_ids_match_reference_tokenizer(monkeypatch, name, prefix):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 100_000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(f"{name}.json"))
    rng = random.Random(0)
    if prefix:
        tokenizer.normalizer = normalizers.Prepend(prefix)
    wordwise = WordwiseTokenizer(tokenizer.to_str())
    for max_fragments in (0, 0, 12, 12, 12, 30):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))
            for _ in range(500)
        ]
        ids, offsets = wordwise.encode(pa.array(["before", *texts])[1:])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            reference_token_ids(tokenizer, text) for text in texts
        ]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
@pytest.mark.parametrize("added", [[], ["zqa"]])
def test_simple_word_ids_match_reference_tokenizer(name, added):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(f"{name}.json"))
    rng = random.Random(1)
    tokenizer.add_tokens(added)
    texts = [
        "".join(rng.choices("zqaetTÉéßÿÞ×   \n\n.", k=rng.randint(0, 80)))
        for _ in range(2000)
    ]
    ids, offsets = WordwiseTokenizer(tokenizer.to_str()).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def make_sample_blocks():
    rng = np.random.default_rng(0)
    second_order = [1, 2]
    while len(second_order) < 3000:
        second_order.append((second_order[-1] + 3 * second_order[-2] + 1) % 17)
    blocks = {
        "single": [2**20],
        "constant": [7] * 3000,
        "skewed": rng.geometric(0.5, 3000) * 1000,
        "first_order": np.tile(rng.permutation(50_000)[:100], 30),
        "second_order": second_order,
        "noise": rng.integers(50_000, size=2999),
    }
    return {name: np.array(ids, np.uint32) for name, ids in blocks.items()}


def test_blocks_round_trip_singly_or_batched_and_compress_at_each_context_order():
    blocks = make_sample_blocks()
    encoded = dict(zip(blocks, encode_blocks(list(blocks.values()))))
    assert all(
        map(np.array_equal, decode_blocks(list(encoded.values())), blocks.values())
    )
    for name in ("single", "noise"):
        assert encode_blocks([blocks[name]]) == [encoded[name]]
        assert np.array_equal(decode_blocks([encoded[name]])[0], blocks[name])
    bits = {name: 8 * len(encoded[name]) / len(ids) for name, ids in blocks.items()}
    assert (
        bits["constant"] < 0.1
        and bits["skewed"] < 2.4
        and bits["first_order"] < 1
        and bits["second_order"] < 1
    )


def test_blocks_with_extreme_lengths_and_alphabet_sizes_round_trip():
    rng = np.random.default_rng(1)
    lengths = (1, 2, 3, 4, 32, 33, 1024, 1025, MAX_BLOCK_IDS)
    blocks = [
        rng.integers(size, size=length, dtype=np.uint32)
        for length in lengths
        for size in (1, 3, 5000)
    ]
    blocks.append(rng.permutation(MAX_BLOCK_IDS).astype(np.uint32))
    assert all(map(np.array_equal, decode_blocks(encode_blocks(blocks)), blocks))


def test_detects_block_corruption():
    (block,) = encode_blocks(
        [np.random.default_rng(0).integers(500, size=60, dtype=np.uint32)]
    )
    # Simulate corruption with bit flips. Skip the range code's last two digits, which may contain unused bits.
    flipped = [
        block[:i] + bytes([block[i] ^ 0x10]) + block[i + 1 :]
        for i in range(0, len(block) - 8, 3)
    ]
    for corrupted in [b"", block[:20], block[:-12], *flipped]:
        with pytest.raises(CorruptBlockError):
            decode_blocks([corrupted])


def make_edge_case_corpus():
    texts = [
        *(make_text(seed, seed * 7 % 90) for seed in range(200)),
        *EDGE_CASE_TEXTS,
        '# "',
        make_text(1, 120_000),
    ]
    corpus = [(5 * i - 100, text) for i, text in enumerate(texts)]
    return [(None, "no id"), corpus[0], *corpus]


def test_token_files_round_trip_in_id_order(large_spark, tmp_path):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    corpus = make_edge_case_corpus()
    write_token_files(
        documents(large_spark, corpus[::-1]),
        str(tmp_path),
        path,
        end_id=2,
        block_ids=512,
    )
    tokenizer = Tokenizer.from_file(path)
    token_ids = [reference_token_ids(tokenizer, text) + [2] for _, text in corpus]
    starts = accumulate(map(len, token_ids), initial=0)
    actual = sorted(
        rows(read_token_files(large_spark, str(tmp_path))), key=lambda row: row[1]
    )
    assert actual == [
        (doc_id, start, len(ids), serialize_ids(ids))
        for (doc_id, _), start, ids in zip(corpus, starts, token_ids)
    ]
    assert sum(
        file.stat().st_size for file in Path(tmp_path).rglob("part-*")
    ) < 1.6 * sum(map(len, token_ids))


def packed_lengths(lengths, is_last=False, **options):
    pieces = [
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]
    windows = Packer(capacity=10, open_windows=2, **options).pack(pieces, is_last)
    return [
        ([piece.length for piece in window.pieces], window.is_leftover)
        for window in windows
    ]


def test_packer_uses_best_fit_and_closes_fullest_window():
    assert packed_lengths([5, 7, 2, 6], max_padding=10) == [
        ([7, 2], False),
        ([6], True),
        ([5], True),
    ]
    assert packed_lengths([5, 7, 6], max_padding=2) == [([7, 3], False), ([5, 3], True)]
    assert packed_lengths([6, 7], is_last=True, max_padding=0) == [
        ([7, 3], False),
        ([3], False),
    ]


@pytest.mark.parametrize(("merged_at_once", "n_merges"), [(8, 1), (2, 3)])
def test_each_token_is_packed_once_with_bounded_padding(
    large_spark, merged_at_once, n_merges
):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    corpus = make_edge_case_corpus()
    packer = Packer(
        capacity=256, open_windows=4, max_padding=3, merged_at_once=merged_at_once
    )
    pieces = pack_documents(
        documents(large_spark, corpus, partitions=5), path, 1, packer
    ).collect()

    tokenizer = Tokenizer.from_file(path)
    expected = defaultdict(bytes)
    actual = defaultdict(bytes)
    sequence_lengths = defaultdict(int)
    token_ids = {
        doc_id: reference_token_ids(tokenizer, text) + [1] for doc_id, text in corpus
    }
    for doc_id, _ in corpus:
        expected[doc_id] += serialize_ids(token_ids[doc_id])
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.ids == serialize_ids(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.length > 0 and piece.doc_tokens == len(token_ids[piece.doc_id])
        actual[piece.doc_id] += piece.ids
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected
    assert (
        max(sequence_lengths.values()) == 256
        and sorted(sequence_lengths.values())[n_merges] >= 253
    )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    empty_df = documents(spark, [])
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    write_token_files(empty_df, str(tmp_path), path, end_id=2)
    assert (
        rows(read_token_files(spark, str(tmp_path)))
        == rows(pack_documents(empty_df, path, 1))
        == []
    )
