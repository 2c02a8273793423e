import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmill.llm import buckets, text_duplicates
from reelmill.llm.minhash import MinHash
from reelmill.llm.text_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from reelmill.sources.workspace import create_local_df
from tests.comparison import components, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, perturb_text, make_text


def shingle_set(text, size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_duplicate_groups(corpus, size):
    shingles = {
        doc_id: shingle_set(text, size) for doc_id, text in corpus if doc_id is not None
    }
    roots = components(
        (i, j)
        for (i, a), (j, b) in combinations(shingles.items(), 2)
        if a & b and 100 * len(a & b) >= 80 * len(a | b)
    )
    return [
        (i, len(shingle_set(text, size)), roots.get(i, i), roots.get(i, i) == i)
        for i, text in corpus
    ]


def make_edge_case_corpus():
    base = make_text(1, 200)
    passage = make_text(2, 60)
    long_text = make_text(3, 30_000)
    chain = [make_text(4, 300)]
    for step in range(12):
        chain.append(perturb_text(chain[-1], step, 5))
    texts = [
        *(perturb_text(base, seed, 1 + seed % 16) for seed in range(80)),
        *(f"{passage} {make_text(100 + n, n)}" for n in range(30)),
        *(make_text(seed, 50) for seed in range(200, 240)),
        *[make_text(5, 40)] * 60,
        *reversed(chain),
        *(
            long_text,
            long_text[:-40],
            long_text[: len(long_text) // 2] + make_text(6, 15_000),
        ),
        *(
            "a b c d e",
            "a b c d e f",
            "A  B\tc\nd e",
            "one",
            "ONE",
            "é",
            "É",
            "one one one",
            "one one",
        ),
        *EDGE_CASE_TEXTS,
    ]
    corpus = [(7 * i - 300, text) for i, text in enumerate(texts)]
    return sorted([*corpus, corpus[3], corpus[-1]], key=lambda row: row[0]) + [
        (None, base)
    ]


@pytest.mark.parametrize(("size", "pivots"), [(2, 3), (5, 0)])
def test_groups_match_brute_force_with_and_without_pivots(
    large_spark, monkeypatch, size, pivots
):
    monkeypatch.setattr(text_duplicates, "PIVOTS_TRIED_FIRST", pivots)
    monkeypatch.setattr(buckets, "BROADCAST_IDS", 100)
    corpus = make_edge_case_corpus()
    groups_df = find_near_duplicate_groups(
        documents(large_spark, corpus), MinHash(shingle_words=size), rows_per_side=16
    )
    assert rows(groups_df) == reference_duplicate_groups(corpus, size)


@pytest.mark.parametrize(
    "index", [MinHash(), MinHash(chunks=14, chunk_symbols=7, chunk_errors=2)]
)
def test_signatures_within_max_distance_share_a_bucket_key(spark, index):
    rng, signatures = np.random.default_rng(0), []
    for pair_id in range(100):
        original = np.zeros((index.chunks, 8), np.uint8)
        original[:, : index.chunk_symbols] = rng.integers(
            256, size=(index.chunks, index.chunk_symbols)
        )
        perturbed = original.copy()
        for chunk_no, chunk in enumerate(perturbed):
            n_errors = index.chunk_errors + (chunk_no != pair_id % index.chunks)
            chunk[rng.permutation(index.chunk_symbols)[:n_errors]] ^= rng.integers(
                1, 256, n_errors, np.uint8
            )
        assert (original != perturbed).sum() == index.max_distance
        signatures += [
            (pair_id, signature.view("<i8").ravel().tolist())
            for signature in (original, perturbed)
        ]
    keys_df = index.keys(
        create_local_df(spark, signatures, "doc_id bigint, signature array<bigint>")
    )
    collisions_df = (
        keys_df.groupBy("doc_id", "key")
        .count()
        .where(F.col("count") == 2)
        .select("doc_id")
    )
    assert rows(collisions_df) == [(pair_id,) for pair_id in range(100)]


def test_rejects_index_too_strict_for_threshold():
    with pytest.raises(ValueError, match="miss many links"):
        MinHash(percent=60)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = make_text(1, 200)
    corpus = [
        (5, text),
        (5, text),
        (6, perturb_text(text, 1, 1)),
        (7, make_text(2, 50)),
        (8, None),
        (9, None),
        (None, text),
    ]
    docs_df = documents(spark, corpus)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df) == [
        row for row in rows(docs_df.distinct()) if row[0] != 6
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_tiles_have_bounded_size_and_cover_each_pair_once(large_spark):
    members_df = large_spark.range(300).select(
        F.least(F.col("id") % 9, F.lit(2)).alias("bucket"),
        "id",
        (F.col("id") % 2 == 0).alias("is_left"),
    )
    tiles = buckets.assign_tiles(members_df, ["bucket"], "id", 20).toPandas()
    pairs = tiles[tiles.is_left].merge(tiles[~tiles.is_left], on=["bucket", "tile"])
    expected = [
        (i, j)
        for i in range(0, 300, 2)
        for j in range(1, 300, 2)
        if min(i % 9, 2) == min(j % 9, 2)
    ]
    assert sorted(zip(pairs.id_x, pairs.id_y)) == expected
    assert tiles.groupby(["bucket", "tile"]).size().max() <= 60
