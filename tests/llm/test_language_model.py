import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reelmill.llm.language_model import score_documents
from tests.comparison import frame, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_text


def tokenize(text):
    return [*(text or "").encode().lower().split(), b"E"]


def extract_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes from most recent, bit) for each bit of the text."""
    data = b"S" * depth + b" ".join(tokenize(text))
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - depth : offset][::-1], int(bits[i]))
            for i in range(8)
        )


def weighted_probability(events, depth):
    """Compute the context tree weighting (CTW) probability of (context, bit) events as an exact fraction."""
    kt_estimate = Fraction(1)
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if depth == 0:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(
            weighted_probability(child_events, depth - 1)
            for child_events in children.values()
        )
    ) / 2


def reference_scores(corpus, train_texts, depth):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    trees = defaultdict(list)
    for text in train_texts:
        for prefix, context, bit in extract_bit_contexts(text, depth):
            trees[prefix].append((context, bit))
    train_probs = defaultdict(
        lambda: 1,
        {
            prefix: weighted_probability(events, depth)
            for prefix, events in trees.items()
        },
    )
    for _, text in corpus:
        words, total = tokenize(text), counts.total()
        base_score = sum(
            math.log10((counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for word in words
        )
        score = sum(
            math.log10(
                weighted_probability([*trees[prefix], (context, bit)], depth)
                / train_probs[prefix]
            )
            for prefix, context, bit in extract_bit_contexts(text, depth)
        )
        yield len(words), sum(
            word in counts for word in words
        ), total, base_score, score


@pytest.mark.parametrize(("depth", "broadcast_bytes"), [(4, 1 << 20), (3, 400), (2, 0)])
def test_scores_match_reference_implementation(large_spark, depth, broadcast_bytes):
    texts = [
        "the cat sat",
        "The  cat\tsat on a mat",
        "the cat sat",
        "a hat the cat",
        "zebra the",
        *EDGE_CASE_TEXTS,
    ]
    corpus = [(0, texts[0]), *enumerate(texts), (None, "the hat")]
    train_texts = [text for doc_id, text in corpus if doc_id is None or doc_id % 3 != 1]
    actual = rows(
        score_documents(
            documents(large_spark, corpus),
            F.col("doc_id") % 3 == 1,
            depth,
            broadcast_bytes,
        )
    )
    assert [row[:2] for row in actual] == [
        (i, i is not None and i % 3 == 1) for i, _ in corpus
    ]
    for row, expected in zip(actual, reference_scores(corpus, train_texts, depth)):
        assert row[2:7] == pytest.approx(expected, rel=1e-9)


def test_held_out_text_scores_higher_than_reversed_text_or_corrupted_suffix(spark):
    long_text = make_text(1000, 100_000)
    held_out_texts = [
        make_text(999, 200),
        make_text(999, 200)[::-1],
        long_text,
        long_text[:-3] + "###",
    ]
    corpus = [(seed, make_text(seed, 200)) for seed in range(50)] + list(
        enumerate(held_out_texts, 100)
    )
    scores = frame(
        score_documents(documents(spark, corpus), F.col("doc_id") >= 100)
    ).set_index("doc_id")
    assert scores.bits_per_byte[100] < 2.2 and scores.bits_per_byte[101] > 5
    assert scores.n_tokens[102] == 100_001 and scores.score[103] < scores.score[102] - 3


def test_handles_empty_input_and_empty_training_set(spark):
    assert rows(score_documents(documents(spark, []), F.lit(False))) == []
    (row,) = score_documents(documents(spark, [(1, "ab")]), F.lit(True)).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        0,
        pytest.approx(8),
    )
