"""The keyed price store and its batch jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickplay.folders import Folder
from tickplay.functions.numbers import floor_div
from tickplay.functions.times import partition_hour
from tickplay.plans.prices import candles, quote_board
from tickplay.plans.tick_audit import summarize_merge
from tickplay.plans.ticks import (
    MESSAGE_KEY,
    REJECT_SCHEMA,
    TICK_KEY,
    TICK_WRITE_SCHEMA,
    with_write_mode,
    decode_messages,
    parse_ticks,
    get_rejected_messages,
    surviving_writes,
)
from tickplay.session import materialize
from tickplay.sinks.keyed import KeyedTable
from tickplay.sinks.ledger import AppendOnlyTable
from tickplay.sinks.snapshots import publish_snapshot, read_snapshots
from tickplay.sinks.versioned import VersionedTable, get_current_version

QUOTE_BOARD = "latest_quotes"
TICKS_PER_FILE = 2_000_000
_BY_HOUR, _BY_DAY = "trade_hour", "trade_day"


def open_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the price store: one tick per code and trade time, partitioned by trade hour or day.

    Each tick records its log position and write mode (insert or upsert), so the first insert or
    the last upsert for a key is retained even when messages are duplicated or arrive out of order.
    Seeded ticks are treated as inserts that precede the log.
    """
    return _open_partitioned_store(
        spark, path, get_current_version(Folder(spark, path)).part_column or _BY_HOUR
    )


def seed_store(ticks: DataFrame, path: str) -> KeyedTable:
    """Initialize the store from `ticks` if it does not exist yet, and open it.

    A new store is partitioned by day if `ticks` is non-empty and no day exceeds `TICKS_PER_FILE`.
    """
    spark = ticks.sparkSession
    if open_store(spark, path).version().number == 0:
        # Corrupt timestamps share one partition, so this collects at most 100 years of daily counts.
        daily_counts = (
            ticks.groupBy(_open_partitioned_store(spark, path, _BY_DAY).part)
            .count()
            .collect()
        )
        is_low_volume = daily_counts and all(
            row["count"] <= TICKS_PER_FILE for row in daily_counts
        )
        _open_partitioned_store(
            spark, path, _BY_DAY if is_low_volume else _BY_HOUR
        ).seed(ticks)
    return open_store(spark, path)


def get_store_partitions(store: KeyedTable, hours: Collection[str]) -> set[str]:
    """Map hour partition values to store partitions. The corrupt-timestamp partition maps to itself."""
    is_partitioned_by_day = store.part_column == _BY_DAY
    return {
        hour[:-2] if is_partitioned_by_day and hour.isdigit() else hour
        for hour in hours
    }


def open_dead_letters(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the dead-letter table: one row per rejected message, with its reason and raw payload."""
    return AppendOnlyTable(spark, path, REJECT_SCHEMA, MESSAGE_KEY, "logged_at")


def write_dead_letters(messages: DataFrame, path: str) -> DataFrame:
    """Append invalid messages to the dead-letter table and return the table."""
    dead_letters = open_dead_letters(messages.sparkSession, path)
    dead_letters.add(get_rejected_messages(decode_messages(messages)))
    return dead_letters.read()


def merge_log_into_store(
    messages: DataFrame, store: KeyedTable, overwrite: bool = True
) -> DataFrame:
    """Merge a full message log into a new store version and return a daily change summary.

    Ticks are upserted, or insert-only if `overwrite` is false. Only affected partitions are
    rewritten. Readers see the previous version until the new one is committed, and the merge is
    idempotent.
    """
    ticks = materialize(
        with_write_mode(parse_ticks(messages), overwrite), "logged-ticks"
    )
    affected_partitions = store.parts_of(ticks)
    before_merge = store.read(affected_partitions)
    store.merge(ticks)
    return summarize_merge(store.read(), before_merge, store.read(affected_partitions))


def publish_quote_board(ticks: DataFrame, markets: DataFrame, folder: str) -> DataFrame:
    """Overwrite the front end's quote board in `folder` and return the published snapshot."""
    board = quote_board(ticks, markets)
    publish_snapshot(board, folder, QUOTE_BOARD)
    return read_snapshots(ticks.sparkSession, folder, [QUOTE_BOARD], board.schema)


def write_candles(ticks: DataFrame, path: str) -> DataFrame:
    """Overwrite the table of minute, hour and day candles and return it."""
    candles_df = candles(ticks)
    table = VersionedTable(ticks.sparkSession, path, candles_df.schema)
    table.replace(candles_df)
    return table.read()


def _open_partitioned_store(
    spark: SparkSession, path: str, part_column: str
) -> KeyedTable:
    hour = partition_hour(F.col("trade_timestamp"))
    partition_expr = floor_div(hour, 100) if part_column == _BY_DAY else hour
    return KeyedTable(
        spark,
        path,
        TICK_WRITE_SCHEMA,
        surviving_writes,
        part_column,
        partition_expr,
        TICK_KEY,
    )
