"""Small raw tables covering edge cases. All titles, tags and malformed lines are synthetic test data."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_MOVIE_FIELDS = {"movie_id": pa.int64(), "title": pa.string(), "genres": pa.string()}
_RATING_FIELDS = {
    "user_id": pa.int64(),
    "movie_id": pa.int64(),
    "rating": pa.float64(),
    "epoch_s": pa.int64(),
}
TABLE_SCHEMAS = {
    "movies": _MOVIE_FIELDS,
    "ratings": _RATING_FIELDS,
    "movie_tags": {
        "user_id": pa.int64(),
        "movie_id": pa.int64(),
        "tag": pa.string(),
        "epoch_s": pa.int64(),
    },
    "movie_links": {
        "movie_id": pa.int64(),
        "imdb_id": pa.int64(),
        "tmdb_id": pa.int64(),
    },
    "rating_updates": _RATING_FIELDS | {"delivery_no": pa.int32()},
    "movie_updates": _MOVIE_FIELDS | {"delivery_no": pa.int32()},
    "csv_lines": {
        "feed": pa.string(),
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
}

NEW_YEAR_2018 = 1_514_764_800
LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
EDGE_CASE_TEXTS = [
    "plain",
    " padded ",
    "comma, inside",
    '"quoted" start',
    ' "padded quote"',
    'lone " quote',
    '""',
    "back\\slash\\",
    '\\"',
    "#hash",
    "\t",
    "\u00a0nbsp",
    "line\u2028separator",
    "Кино 🎬",
    "￮ before the astral planes",
    "null",
    "long " * 3000,
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every raw table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, fields in TABLE_SCHEMAS.items():
        records = [dict(zip(fields, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)), folder / f"{name}.parquet"
        )
    return str(folder)


def _inject_dirty_rows(
    rows: list[tuple], rng: random.Random, n_nullable: int
) -> list[tuple]:
    """Return ``rows`` shuffled with duplicates, single-null rows and a row that is null in every nullable column."""
    rows_with_null = [
        tuple(
            None if i == null_index else value
            for i, value in enumerate(rng.choice(rows))
        )
        for null_index in range(n_nullable)
        for _ in range(3)
    ]
    dirty_rows = [
        *rows,
        *rng.choices(rows, k=len(rows) // 5),
        *rows_with_null,
        (None,) * n_nullable + rows[0][n_nullable:],
    ]
    return rng.sample(dirty_rows, len(dirty_rows))


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    user_ids = [0, -5, 2**32 + 1, LARGEST_ID, SMALLEST_ID, *range(1, 56)]
    movie_ids = [0, -1, 2**32 + 1, LARGEST_ID, SMALLEST_ID, *range(1, 14)]
    base_timestamps = [
        0,
        -86_401,
        NEW_YEAR_2018,
        NEW_YEAR_2018 + 365 * 86_400,
        1_600_000_000,
        1_600_604_800,
    ]
    rating_values = [0.5, 1.0, 2.5, 3.0, 3.75, 4.0, 4.0, 4.25, 4.5, 5.0] * 4 + [
        0.25,
        5.5,
        -1.0,
        math.nan,
        math.inf,
        -0.0,
    ]

    def make_timestamp() -> int:
        return rng.choice(base_timestamps) + rng.choice(
            [-1, 0, 1, 1_800, 3_600, 3_601, 5_402, 90_000]
        )

    def make_rating() -> tuple:
        return (
            rng.choice(user_ids),
            rng.choice(movie_ids),
            rng.choice(rating_values),
            make_timestamp(),
        )

    ratings = [make_rating() for _ in range(1_400)]
    ratings += [(1, 1, 3.0, NEW_YEAR_2018)] * 700 + [
        (2, 1, 4.0, NEW_YEAR_2018 + 997 * step) for step in range(300)
    ]
    ratings += [(3, movie, 4.5, make_timestamp()) for movie in range(1, 120)]
    # Two movies tied at a mean of exactly 4.265, and a third that is one vote below the minimum vote count.
    ratings += [
        (user, movie, 4.5 if user < 53 else 4.0, 5)
        for user in range(100)
        for movie in (201, 200)
    ]
    ratings += [(user, 202, 5.0, 5) for user in range(49)]

    genres = [
        "Saga",
        "Saga|Farce",
        "Farce|Farce|saga",
        "|Quest",
        "Quest|",
        "(unsorted)",
        "Stunt|Saga|🎬",
        "￮",
    ]
    title_suffixes = [" (1997)", " (2001)  ", " (2010) x", "(0999)", " (１９９９)", ""]

    def make_movie(movie_id: int) -> tuple:
        return (
            movie_id,
            rng.choice(EDGE_CASE_TEXTS) + rng.choice(title_suffixes),
            rng.choice(genres),
        )

    movies = [
        make_movie(movie_id)
        for movie_id in [*movie_ids[:-2], *movie_ids[:6], 200, 201, 202, 300, 301, 302]
    ]
    movies += [(1, "", "Saga"), (12, "Only invalid", ""), (303, None, "Saga")]
    tag_values = [
        *EDGE_CASE_TEXTS,
        "PLAIN",
        " Plain",
        "КИНО 🎬",
        "Émile",
        "émile",
        "",
        "   ",
    ]
    tags = [
        (*rng.choice(ratings)[:2], rng.choice(tag_values), make_timestamp())
        for _ in range(600)
    ]
    links = [
        (movie_id, 1_000 + movie_id // 2, 1_000 + (movie_id + 1) // 2)
        for movie_id in range(2, 40)
    ]
    links += [
        (0, None, 5),
        (0, 7, None),
        (0, 7, 9),
        (-1, None, None),
        (LARGEST_ID, 9, 7),
        (SMALLEST_ID, 9, None),
    ]

    redelivered = [
        (user, movie_id, rng.choice(rating_values), ts)
        for user, movie_id, _, ts in rng.sample(ratings, 150)
    ]
    new_user_ratings = [(1_000 + i % 9, *make_rating()[1:]) for i in range(40)]
    rating_updates = [
        (*row, rng.choice([2, 3, 10]))
        for row in [*redelivered, *redelivered[:40], *new_user_ratings]
    ]
    return {
        "movies": _inject_dirty_rows(movies, rng, 3),
        "ratings": _inject_dirty_rows(ratings, rng, 4),
        "movie_tags": _inject_dirty_rows(tags, rng, 4),
        "movie_links": _inject_dirty_rows(links, rng, 3),
        "rating_updates": [
            *_inject_dirty_rows(rating_updates, rng, 4),
            (1, 1, 9.0, 2_000_000_000, 1),
        ],
        "movie_updates": _inject_dirty_rows(
            [
                (*make_movie(m), rng.choice([1, 4]))
                for m in [*movie_ids, *movie_ids[:5], 400]
            ],
            rng,
            3,
        ),
        "csv_lines": _make_landing_file_lines(),
    }


def _make_landing_file_lines() -> list[tuple]:
    rating_lines = [
        "1,2,3.5,4",
        "",
        '"1","2","-3","4"',
        ",,,",
        "1,2",
        "1,2,3,4,5",
        '1,2,"3.5,4',
        '1,2"",3,4',
        '"1"x,2,3,4',
        "+1, 2,3.,4.0",
        "9223372036854775807,-9223372036854775808,1e1,9223372036854775808",
        "007,-0,NaN,٣",
        '"",2,".5","4,5"',
        "user_id,movie_id,rating,epoch_s",
    ]
    movie_lines = [
        '1,"A, The",B|C',
        '2,"""Great"" X",',
        "3, spaced \\,g ",
        'x,"",g',
        '5,"',
    ]
    movie_lines.append('4,"' + 'ab,""' * 5_000 + '",g')
    lines_by_file = {
        ("ratings", "plain.csv"): ["user_id,movie_id,rating,epoch_s", *rating_lines],
        ("ratings", "marked.csv"): [
            "\ufeffUSER_ID,movie_id,Rating,epoch_s",
            *rating_lines[:3],
        ],
        ("ratings", "twice_marked.csv"): [
            "\ufeff\ufeffuser_id,movie_id,rating,epoch_s",
            "1,2,3,4",
        ],
        ("ratings", "swapped.csv"): ["movie_id,user_id,rating,epoch_s", "1,2,3,4"],
        ("ratings", "headless.csv"): rating_lines,
        ("movies", "plain.csv"): ["movie_id,title,genres", *movie_lines],
        ("movies", "marked.csv"): ["movie_id, title,genres", *movie_lines[:2]],
        ("links", "repeated.csv"): ["movie_id,imdb_id,imdb_id,tmdb_id"],
        ("posters", "other.csv"): ["movie_id,title,genres", ""],
    }
    lines = [
        (*file, line_no, text)
        for file, texts in lines_by_file.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [
        *lines,
        ("ratings", "no_first_line.csv", 2, "user_id,movie_id,rating,epoch_s"),
    ]
