from collections import Counter
from itertools import product

import numpy as np
import pytest

from reelmill.llm.mixing import (
    make_cyclic_weighting,
    fit_budget,
    mix_sources,
    nearest_subset_sum,
    with_copy_counts,
)
from reelmill.llm.texts import word_count
from tests.comparison import frame, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

MIX_OPTIONS = {
    "weigh": make_cyclic_weighting([3, 1, 2]),
    "budget": 1.5,
    "max_passes": 2,
}


def test_nearest_subset_sum_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(200):
        lengths, counts, budget = (
            rng.integers(1, 60, 4),
            rng.integers(0, 5, 4),
            int(rng.integers(0, 300)),
        )
        totals = [
            int(lengths @ selected_counts)
            for selected_counts in product(*(range(count + 1) for count in counts))
        ]
        selected_counts = nearest_subset_sum(lengths, counts, budget)
        assert (selected_counts <= counts).all() and lengths @ selected_counts == min(
            totals, key=lambda t: (abs(t - budget), t)
        )


def test_large_budget_is_met_exactly_with_uniform_sampling_across_lengths():
    lengths = np.arange(1, 5001)
    counts = 10**10 // lengths
    budget = int(0.37 * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected_counts == budget
    np.testing.assert_allclose(selected_counts / counts, 0.37, atol=0.001)


def corpus():
    rng = np.random.default_rng(1)
    doc_counts = {
        "B": 300,
        "a": 100,
        "b": 2,
        "é": 40,
        "😀": 100,
        "\uffee": 30,
        None: 60,
    }
    records = [
        ("w " * int(rng.integers(1, 80)), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    records += (
        [("w " * 7, "B")] * 400
        + [(text, "a") for text in EDGE_CASE_TEXTS]
        + [(None, "void")]
    )
    return [(doc_id, *record) for doc_id, record in enumerate(records)]


def redistribute_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: [3, 1, 2][i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in sizes
            if s not in capped and weights[s] * budget_per_weight > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, weight * budget_per_weight)
                for source, weight in weights.items()
            }
        capped |= newly_capped


def test_every_source_meets_its_target_regardless_of_partitioning(spark, large_spark):
    def compute_mix_plan(docs_df):
        return (
            frame(
                with_copy_counts(docs_df, word_count(), **MIX_OPTIONS).select(
                    "doc_id", "mix.*"
                )
            )
            .set_index("doc_id")
            .sort_index()
        )

    actual = compute_mix_plan(documents(large_spark, corpus()))
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text, source in corpus():
        assert actual["size"][doc_id] == len((text or "").encode().split())
        source_sizes[source] += actual["size"][doc_id]
        sampled_sizes[source] += actual["size"][doc_id] * actual.copies[doc_id]
    targets = redistribute_targets(source_sizes)
    assert actual.target.tolist() == pytest.approx(
        [targets[source] for _, _, source in corpus()]
    )
    assert actual.source_size.tolist() == [
        source_sizes[source] for _, _, source in corpus()
    ]
    assert (
        dict(sampled_sizes) == pytest.approx(targets, abs=0.5)
        and actual.copies.between(0, 2).all()
    )
    assert actual.copies.equals(
        compute_mix_plan(documents(spark, corpus()[::-1], partitions=7)).copies
    )


def test_upsampling_duplicates_whole_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, "a b", "s"),
            (1, "a b", "s"),
            (None, "w " * 200_000, "s"),
            (2, "w " * 199_996, "s"),
        ],
    )
    mixed_df = mix_sources(docs_df, word_count(), **MIX_OPTIONS)
    actual = rows(mixed_df)
    assert mixed_df.dtypes == docs_df.dtypes and set(actual) == set(rows(docs_df))
    assert sum(len(row[1].split()) for row in actual) == 600_000


def test_empty_input_returns_no_rows(spark):
    assert rows(mix_sources(documents(spark, []), word_count(), **MIX_OPTIONS)) == []
