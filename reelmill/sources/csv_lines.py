"""Strict parsing of landed CSV files stored as lines (feed, file_name, line_no, line_text).

Spark's CSV reader repairs broken quoting and cannot report why a line is malformed. These loaders assign every line
a validation status instead, using only built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.text import ascii_lower
from reelmill.operators.joins import lookup_join
from reelmill.sources.csv_files import BYTE_ORDER_MARK
from reelmill.sources.schemas import EXPORTS, ExportSpec

# Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
FIELD = rf'(?>{QUOTED_FIELD}|[^",]*+)'
WELL_QUOTED_LINE = rf"\A{FIELD}(?:,{FIELD})*+\z"
NUMBER_FORMATS = {"bigint": r"\A-?[0-9]++\z", "double": r"\A-?[0-9]++(?:\.[0-9]++)?\z"}


def _normalize_header() -> Column:
    return ascii_lower(F.regexp_replace("line_text", rf"\A{BYTE_ORDER_MARK}", ""))


def _header_status(header: Column) -> Column:
    expected = F.coalesce(
        *(F.when(F.col("feed") == export.feed, export.header) for export in EXPORTS)
    )
    has_same_columns = F.sort_array(F.split(header, ",")) == F.sort_array(
        F.split(expected, ",")
    )
    return (
        F.when(header == expected, "ok")
        .when(has_same_columns, "reordered")
        .otherwise("unknown")
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header status ('ok', 'reordered' or 'unknown') and its counts of data and empty lines."""
    is_header = F.col("line_no") == 1
    is_body = F.col("line_no") > 1
    is_empty = F.col("line_text") == ""
    status = F.when(is_header, _header_status(_normalize_header()))
    per_file = (
        lines.withColumn("status", status)
        .groupBy("feed", "file_name")
        .agg(
            F.bool_or(F.col("status") == "ok").alias("is_ok"),
            F.bool_or(F.col("status") == "reordered").alias("is_reordered"),
            F.count_if(is_body & ~is_empty).alias("n_data_lines"),
            F.count_if(is_body & is_empty).alias("n_empty_lines"),
        )
    )
    file_status = (
        F.when(F.col("is_ok"), "ok")
        .when(F.col("is_reordered"), "reordered")
        .otherwise("unknown")
    )
    return per_file.select(
        "feed",
        "file_name",
        file_status.alias("status"),
        "n_data_lines",
        "n_empty_lines",
    )


def find_rejected_files(lines: DataFrame, export: ExportSpec) -> DataFrame:
    """Return the feed's files that ``load_lines`` skips, with the rejection reason."""
    return check_headers(lines.filter(F.col("feed") == export.feed)).filter(
        F.col("status") != "ok"
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )


def _cast_field(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return text
    return F.when(text.rlike(NUMBER_FORMATS[data_type]), text.try_cast(data_type))


def load_lines(lines: DataFrame, export: ExportSpec) -> DataFrame:
    """Parse each non-empty data line of the feed into a typed row, skipping files without a valid header.

    ``status`` is the first match among 'bad_quotes' (all values are null), 'field_count', 'bad_value' (a non-empty
    field cannot be parsed as its numeric type) and 'ok'. Malformed lines never fail the load.
    """
    lines = lines.filter(F.col("feed") == export.feed).drop("feed")
    valid_files = lines.filter(
        (F.col("line_no") == 1) & (_normalize_header() == export.header)
    ).select("file_name")
    data_lines = lookup_join(
        lines.filter((F.col("line_no") > 1) & (F.col("line_text") != "")),
        valid_files,
        "file_name",
        "left_semi",
    )

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "line_text"), F.lit(f",({FIELD})")
    )
    parsed_df = data_lines.withColumn(
        "fields", F.when(F.col("line_text").rlike(WELL_QUOTED_LINE), fields)
    ).withColumns(
        {
            f"{name}_text": _unquote(F.get("fields", position))
            for position, name in enumerate(export.columns)
        }
    )
    typed_df = parsed_df.withColumns(
        {
            name: _cast_field(F.col(f"{name}_text"), data_type)
            for name, data_type in export.columns.items()
        }
    )
    cast_failures = [
        F.col(f"{name}_text").isNotNull() & F.col(name).isNull()
        for name in export.columns
    ]
    status = (
        F.when(F.col("fields").isNull(), "bad_quotes")
        .when(F.size("fields") != len(export.columns), "field_count")
        .when(F.greatest(*cast_failures), "bad_value")
        .otherwise("ok")
    )
    return typed_df.select(
        "file_name", "line_no", *export.columns, status.alias("status")
    )
