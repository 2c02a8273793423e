"""Predefined corpus queries. Each takes a session and a directory with ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm import mixing, packing, quality, secret_scan, token_files
from reelmill.llm.byte_network import ByteNetwork
from reelmill.llm.embedding_duplicates import find_duplicate_embedding_groups
from reelmill.llm.language_model import score_documents
from reelmill.llm.minhash import MinHash
from reelmill.llm.neighbours import find_nearest_neighbours
from reelmill.llm.text_duplicates import find_near_duplicate_groups
from reelmill.llm.texts import word_count
from reelmill.llm.tokenizing import resolve_tokenizer_path
from reelmill.sources.workspace import materialize, new_scratch_path

MIN_QUALITY = 0.7
MIX_CONFIG = {
    "weigh": mixing.make_cyclic_weighting([3, 1, 2]),
    "budget": 1.5,
    "max_passes": 2,
}


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a row is in ``fold``. Uses the CRC-32 of doc_id as a string, so any tool can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their two-word shingles, and flag the first of each group as kept."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), MinHash(shingle_words=2)
    )


def duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group same-label vectors with cosine similarity of at least 0.98, and flag the first of each group as kept."""
    return find_duplicate_embedding_groups(
        read_table(spark, sf_dir, "embeddings"), threshold=0.98
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every vector whose id is divisible by 20."""
    return find_nearest_neighbours(
        read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's predictability with language models trained on 80% of the corpus."""
    return score_documents(
        read_table(spark, sf_dir, "documents"), held_out=_in_fold(1, 5)
    )


def train_quality_network(spark: SparkSession, sf_dir: str) -> ByteNetwork:
    """Train a classifier on the documents and their quality labels, holding out 25% of them."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").filter(~_in_fold(2, 4))
    return quality.train_classifier(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, and flag those held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    scored = docs.select(
        "doc_id",
        quality.quality_score(train_quality_network(spark, sf_dir)).alias("score"),
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the words sampled per document for a mix of 150% of the corpus, with source weights 3, 1, 2."""
    docs = read_table(spark, sf_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mix_plan = mixing.with_copy_counts(doc_sizes, F.col("size"), **MIX_CONFIG).select(
        "doc_id", "source", "mix.*"
    )
    sampled_words = F.col("size") * F.col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
        "source",
    )


def token_store(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids, read it back, and return each document's offset and checksum."""
    store_dir = output or new_scratch_path(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    token_files.write_token_files(
        docs, store_dir, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    stored_docs = token_files.read_token_files(spark, store_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences, and return each piece with its token ids and their checksum."""
    pieces = packing.pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, and return each piece's sequence and offset."""
    return build_packed_pieces(read_table(spark, sf_dir, "documents")).drop("ids")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the credentials in each document, with counts and a digest of the three base rules' matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.with_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
