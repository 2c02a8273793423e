"""Convert raw documents to packed training sequences in five stages, with intermediate results stored as Parquet.

Each stage takes a session, the previous stage's output, and the input table directory. All stages except the last
preserve their input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm import queries
from reelmill.llm.mixing import mix_sources
from reelmill.llm.quality import quality_score
from reelmill.llm.secret_scan import redact_secrets
from reelmill.llm.text_duplicates import drop_near_duplicates
from reelmill.llm.texts import word_count
from reelmill.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by classifier score, treating null text as empty. Keep all rows if there are no training labels."""
    classifier = queries.train_quality_network(spark, sf_dir)
    return (
        docs.filter(quality_score(classifier) >= queries.MIN_QUALITY)
        if classifier.is_trained
        else docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle overlap, keeping the lowest doc_id. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` in affected rows. No rows are dropped or otherwise changed."""
    return redact_secrets(docs, length_column="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 150% of the word count with cyclic source weights 3, 1, 2, using each document at most twice."""
    return mix_sources(docs, word_count(), **queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences and return the pieces with their IDs."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_per_group),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
