"""Convert epoch seconds to UTC dates arithmetically, independent of the session time zone.

Values outside the range of Spark's date or timestamp type return null instead of failing the job.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
MAX_TIMESTAMP_S = (2**63 - 1) // 1_000_000


def period_index(period_s: int, epoch_s: str = "epoch_s") -> Column:
    """Return the number of whole periods since the Unix epoch (Thursday 1970-01-01), negative for earlier times."""
    return F.expr(f"{epoch_s} div {period_s} - if({epoch_s} % {period_s} < 0, 1, 0)")


def date_from_epoch_day(epoch_day: Column) -> Column:
    return F.date_from_unix_date(epoch_day.try_cast("int"))


def utc_date(epoch_s: str = "epoch_s") -> Column:
    return date_from_epoch_day(period_index(SECONDS_PER_DAY, epoch_s))


def utc_month(epoch_s: str = "epoch_s") -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_date(epoch_s), "month")


def utc_year(epoch_s: str = "epoch_s") -> Column:
    return F.year(utc_date(epoch_s))


def is_in_year(year: int, epoch_s: str = "epoch_s") -> Column:
    """Check whether a time falls in ``year``, using an epoch range to allow Parquet predicate pushdown."""
    start_s, end_s = (
        int(datetime(bound, 1, 1, tzinfo=UTC).timestamp()) for bound in (year, year + 1)
    )
    return F.col(epoch_s).between(start_s, end_s - 1)


def instant(epoch_s: str = "epoch_s") -> Column:
    return F.when(
        F.col(epoch_s).between(-MAX_TIMESTAMP_S, MAX_TIMESTAMP_S),
        F.timestamp_seconds(epoch_s),
    )
