"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed from n-gram counts.

Each byte is decomposed into eight binary decisions, and each of the 255 possible decisions has its own context tree
over the preceding bytes. Every node holds a Krichevsky-Trofimov (KT) estimate. Its weighted probability is the mean
of the KT probability of its bits and the product of its children's weighted probabilities. These values do not
depend on bit order, so counts are sufficient. A prediction mixes the estimates from all depths, weighted by their
contributions to those means.

An n-gram packs a byte and its context into one integer, with the oldest byte least significant and the predicted
byte most significant. The subtrees below the two most recent bytes are independent and are computed on the
executors. There are at most 255 * 257 nodes above them, regardless of corpus size.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import hash_salt
from reelmill.session import get_task_count

SUBTREE_DEPTH = 2
MAX_DEPTH = 6
GRAMS_PER_GROUP = 200_000


class NodeLevel(NamedTuple):
    """All nodes at one tree depth. Each ``key`` packs the decision followed by the context, most recent byte first."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray

    def estimate(self, node_idx: np.ndarray, bit: np.ndarray) -> np.ndarray:
        zeros = self.zeros[node_idx]
        ones = self.ones[node_idx]
        return (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()], float)[inverse]


def _aggregate_children(
    children: NodeLevel, are_leaves: bool = False
) -> tuple[NodeLevel, np.ndarray, np.ndarray]:
    """Aggregate ``children``, which must already be keyed by parent, into parent nodes.

    Return the parents, the mixture weight of each parent's KT estimate, and each child's parent index.
    """
    keys, parent_idx = np.unique(children.key, return_inverse=True)
    zeros, ones, log_children = (
        np.bincount(parent_idx, values, len(keys)) for values in children[1:]
    )
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if are_leaves:
        return NodeLevel(keys, zeros, ones, log_kt), np.ones(len(keys)), parent_idx
    log_sum = np.logaddexp(log_kt, log_children)
    return (
        NodeLevel(keys, zeros, ones, log_sum - math.log(2)),
        np.exp(log_kt - log_sum),
        parent_idx,
    )


def _build_subtrees(
    ngrams: pa.Table, depth: int, bit_idx: int
) -> tuple[NodeLevel, np.ndarray, np.ndarray, np.ndarray]:
    """Return the subtree roots for one bit position, and each n-gram's root index, bit value and bit probability."""
    codes = ngrams["unit"].to_numpy()
    counts = ngrams["n_train"].to_numpy()
    byte = codes >> 8 * depth
    context = codes & (1 << 8 * depth) - 1
    decision = (256 | byte) >> 8 - bit_idx
    bit = byte >> 7 - bit_idx & 1
    observed = NodeLevel(
        decision << 8 * depth | context,
        counts * (1 - bit),
        counts * bit,
        np.zeros(len(codes)),
    )
    nodes, _, node_idx = _aggregate_children(observed, are_leaves=True)
    probability = nodes.estimate(node_idx, bit)
    for _ in range(depth - SUBTREE_DEPTH):
        nodes, weights, parent_idx = _aggregate_children(
            nodes._replace(key=nodes.key >> 8)
        )
        node_idx = parent_idx[node_idx]
        probability += weights[node_idx] * (nodes.estimate(node_idx, bit) - probability)
    return nodes, node_idx, bit, probability


def with_log10_probability(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add a ``value`` column with log10 P(byte | context), estimated from the ``n_train`` counts.

    ``ngrams`` holds distinct rows of (unit, n_all, n_train), where ``unit`` is an n-gram with ``depth`` bytes of
    context. ``n_train`` is 0 for n-grams not seen in training.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be {SUBTREE_DEPTH} to {MAX_DEPTH} bytes")
    spark = ngrams.sparkSession
    n_groups = max(get_task_count(spark), ngrams.count() // GRAMS_PER_GROUP)
    group_id = hash_salt(
        n_groups, F.shiftright("unit", 8 * (depth - SUBTREE_DEPTH)) % 256**SUBTREE_DEPTH
    )
    grouped = (
        ngrams.withColumn("group", group_id)
        .repartitionById(get_task_count(spark), "group")
        .groupBy("group")
    )

    def compute_subtree_roots(group: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(_build_subtrees(group, depth, bit_idx)[0]._asdict())
            for bit_idx in range(8)
        )

    roots = grouped.applyInArrow(
        compute_subtree_roots,
        "key long, zeros double, ones double, log_weighted double",
    )
    sums = roots.groupBy(F.shiftright("key", 8)).sum(*NodeLevel._fields[1:]).toArrow()
    first_level, first_weights, _ = _aggregate_children(
        NodeLevel(*(column.to_numpy() for column in sums.columns))
    )
    root_level, root_weights, _ = _aggregate_children(
        first_level._replace(key=first_level.key >> 8)
    )
    top_levels = spark.sparkContext.broadcast(
        [(tuple(first_level), first_weights), (tuple(root_level), root_weights)]
    )

    def predict(group: pa.Table) -> pa.Table:
        log_probability = np.zeros(len(group))
        for bit_idx in range(8):
            nodes, node_idx, bit, probability = _build_subtrees(group, depth, bit_idx)
            for level, weights in top_levels.value:
                parents = NodeLevel(*level)
                nodes, node_idx = (
                    parents,
                    np.searchsorted(parents.key, nodes.key >> 8)[node_idx],
                )
                probability += weights[node_idx] * (
                    nodes.estimate(node_idx, bit) - probability
                )
            log_probability += np.log10(probability)
        return group.drop_columns("group").append_column("value", [log_probability])

    return grouped.applyInArrow(
        predict, "unit long, n_all long, n_train long, value double"
    )
