import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm.byte_network import (
    CHUNK_BYTES,
    PADDING,
    ByteNetwork,
    split_into_chunks,
)
from reelmill.llm.quality import quality_score, train_classifier
from reelmill.sources.workspace import create_local_df
from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_junk_text, make_text

LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.mark.parametrize(
    "length", [0, 1, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 248, 249, 5000]
)
def test_chunks_cover_every_window_without_crossing_document_boundaries(length):
    data = np.random.default_rng(length).integers(97, 123, length, np.uint8).tobytes()
    chunks, counts = split_into_chunks(pa.array(["#", data.decode(), "#"]))
    doc_chunks = [
        chunk[chunk != PADDING].astype(np.uint8).tobytes() for chunk in chunks[1:-1]
    ]
    assert counts.tolist() == [1, len(doc_chunks), 1] and all(
        chunk in data for chunk in doc_chunks
    )
    assert all(
        any(data[offset : offset + 8] in chunk for chunk in doc_chunks)
        for offset in range(length)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1])
    network = ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in ByteNetwork.untrained(rng))
    )
    texts = pa.array([make_text(1, 60), make_junk_text(3, 30), "a"])

    def compute_loss(model):
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    for name, gradient in (
        network.gradient(*split_into_chunks(texts), labels)._asdict().items()
    ):
        step, weights = rng.normal(0, 1e-7, gradient.shape), getattr(network, name)
        loss_delta = compute_loss(
            network._replace(**{name: weights + step})
        ) - compute_loss(network._replace(**{name: weights - step}))
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-3)


def test_classifies_held_out_documents_without_truncation(spark):
    corpus = [
        (i, make_text(i, 30 + i % 90) if i % 4 else make_junk_text(i, 30 + i % 90))
        for i in range(600)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(400)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (9999, 0),
    ]
    long_docs = [
        (1000, make_text(1, 100_000)),
        (1001, make_text(1, 2000) + make_junk_text(3, 100_000)),
    ]
    docs_df = documents(
        spark,
        [
            *corpus,
            corpus[1],
            *long_docs,
            *enumerate(EDGE_CASE_TEXTS, 2000),
            (None, "no id"),
        ],
    )
    network = train_classifier(
        docs_df, create_local_df(spark, labels, LABELS_SCHEMA), max_documents=300
    )
    actual = rows(docs_df.select("doc_id", quality_score(network)))
    scores = dict(actual)
    assert len(actual) == docs_df.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert np.mean([(scores[i] >= 0.7) == (i % 4 > 0) for i in range(400, 600)]) >= 0.97
    assert (
        scores[1000] > 0.9
        and scores[1001] < 0.1
        and scores[2000] == pytest.approx(scores[2001])
    )


def test_scores_default_to_one_half_without_labelled_documents(spark):
    network = train_classifier(
        documents(spark, []), create_local_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert not network.is_trained
    assert rows(
        documents(spark, [(1, "a"), (2, None)]).select(quality_score(network))
    ) == [(0.5,), (0.5,)]
    assert rows(documents(spark, []).select(quality_score(network))) == []
