"""UTC period and date helpers, all independent of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickplay.functions.numbers import floor_div

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def period_index(timestamp: Column | str, width_ms: int) -> Column:
    """Return the index, counted from the epoch, of the `width_ms` period containing a timestamp."""
    return floor_div(F.unix_millis(timestamp), width_ms)


def period_start(period: Column, width_ms: Column | int) -> Column:
    """Return the start timestamp for a period index, or null if it is out of range."""
    return F.timestamp_micros(
        F.try_multiply(period, F.lit(width_ms).cast("bigint") * 1000)
    )


def epoch_ms_to_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if outside the timestamp range."""
    in_range = F.try_multiply(epoch_ms, F.lit(1000)).isNotNull()
    return F.when(
        in_range, F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).try_cast("int"))
    )


def partition_hour(epoch_ms: Column) -> Column:
    """Return the UTC hour partition value, e.g. 2025031207, or null outside the years 2000 to 2099.

    Corrupt timestamps therefore share the null partition instead of each creating their own.
    """
    start_ms, end_ms = (
        int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) * 1000
        for year in (2000, 2100)
    )
    day = epoch_ms_to_date(epoch_ms)
    date_prefix = ((F.year(day) * 100 + F.month(day)) * 100 + F.dayofmonth(day)) * 100
    return F.when(
        epoch_ms.between(start_ms, end_ms - 1),
        date_prefix + floor_div(epoch_ms, HOUR_MS) % 24,
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(period_index(timestamp, DAY_MS).cast("int"))


def is_on_days(timestamp_column: str, days: Collection[date]) -> Column:
    """Return whether a timestamp falls on one of the UTC `days`. Supports Parquet predicate pushdown."""
    epoch_days = [(day - date(1970, 1, 1)).days for day in days]
    start, end = (
        F.timestamp_millis(F.lit(n * DAY_MS))
        for n in (min(epoch_days), max(epoch_days) + 1)
    )
    return F.col(timestamp_column).between(start, end) & period_index(
        timestamp_column, DAY_MS
    ).isin(epoch_days)
