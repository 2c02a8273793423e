"""Small test corpora. All texts are synthetic."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.sources.workspace import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ré",
    "tan",
    "su",
    "ver",
    "on",
    "th",
    "ie",
    "ñu",
    "bel",
    "dor",
    "a",
    "ex",
    "qui",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "Ünï\u00a0çode İ K\u212a 😀 漢字\x1c\x85 S E",
    "a\x00b  c ",
    None,
    "",
]
CONFLICTING_COLUMN_NAMES = [
    *(
        "score",
        "size",
        "key",
        "count",
        "start",
        "length",
        "ids",
        "rank",
        "kept",
        "sketch",
        "unit",
        "tile",
        "row",
    ),
    *(
        "held_out",
        "license",
        "folder",
        "digest",
        "point",
        "copies",
        "is_query",
        "mix",
        "secrets",
        "_source",
        "_row",
    ),
]


def make_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_text(seed: int, n_words: int) -> str:
    return " ".join(make_words(seed, n_words))


def make_junk_text(seed: int, n_words: int) -> str:
    """Generate synthetic low-quality text: pipe-delimited, all caps or a single repeated word."""
    variants = [
        " | ".join(make_words(seed, n_words)),
        make_text(seed, n_words).upper(),
        " ".join(make_words(seed, 1) * n_words),
    ]
    return variants[seed % 3]


def perturb_text(text: str, seed: int, n_edits: int) -> str:
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal and output columns."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, source[0] if source else None, len(text or ""))
        for doc_id, text, *source in rows
    ]
    return with_conflicting_columns(
        create_local_df(spark, full_rows, DOCUMENTS_SCHEMA).repartition(partitions)
    )


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, rows, EMBEDDINGS_SCHEMA).repartition(3)
    )


def to_float32_lists(matrix: np.ndarray) -> list[list[float]]:
    return matrix.astype(np.float32).tolist()


def make_invalid_vectors(dim: int) -> list[list | None]:
    ones = [1.0] * (dim - 1)
    return [
        None,
        [],
        [0.0] * dim,
        [*ones, None],
        [*ones, float("nan")],
        [*ones, float("inf")],
        [-np.inf, *ones],
    ]
