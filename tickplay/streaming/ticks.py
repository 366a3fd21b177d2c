"""Streaming tick pipeline: publish ticker frames to the message log and consume them into tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tickplay.functions.times import MINUTE_MS, partition_hour, period_start
from tickplay.jobs.ticks import open_dead_letters, open_store
from tickplay.operators.shaping import cached, ensure_parallelism
from tickplay.plans.markets import route_ticks
from tickplay.plans.prices import build_minute_candles, trade_period
from tickplay.plans.ticks import (
    GAME_MARKETS,
    LOGGED_TICK_SCHEMA,
    MESSAGE_KEY,
    TICK_KEY,
    with_write_mode,
    decode_messages,
    encode_frames,
    first_wins,
    filter_markets,
    newest_per_market,
    parse_ticks,
    get_rejected_messages,
    get_valid_ticks,
)
from tickplay.sinks.keyed import KeyedTable
from tickplay.sinks.ledger import AppendOnlyTable
from tickplay.sinks.versioned import VersionedTable
from tickplay.sources.message_log import KafkaLog, MessageLog
from tickplay.sources.schemas import (
    AMOUNT,
    FRAME_SCHEMA,
    INSTANT,
    LONG,
    MESSAGE_METADATA_SCHEMA,
    TEXT,
    build_schema,
)
from tickplay.sources.tables import stream_parquet
from tickplay.streaming.runner import CATCH_UP, Pace, run_stream

logger = logging.getLogger(__name__)

_LOGGED_PRICE = build_schema(
    MESSAGE_METADATA_SCHEMA, code=TEXT, trade_timestamp=LONG, trade_price=AMOUNT
)
_CANDLE = build_schema(
    code=TEXT,
    minute_start=INSTANT,
    open_price=AMOUNT,
    high_price=AMOUNT,
    low_price=AMOUNT,
    close_price=AMOUNT,
    ticks=LONG,
)


def publish_frames(
    spark: SparkSession,
    source: str,
    log: MessageLog,
    progress: str,
    pace: Pace = CATCH_UP,
) -> None:
    """Publish each ticker frame under `source` to the message log as one JSON message."""
    frames_df = stream_parquet(spark, source, FRAME_SCHEMA, pace.batch_size)

    def publish_batch(batch_df: DataFrame, batch_id: str) -> None:
        log.send(encode_frames(batch_df.hint("rebalance")), batch_id)

    run_stream(frames_df, publish_batch, progress, pace)


def insert_ticks(
    spark: SparkSession,
    log: MessageLog,
    store: str,
    quarantine: str,
    progress: str,
    pace: Pace = CATCH_UP,
) -> None:
    """Consume and insert ticks for all markets, with first-write-wins semantics per key."""
    tick_store = open_store(spark, store)

    def insert_batch(ticks_df: DataFrame, _: str) -> None:
        tick_store.upsert(with_write_mode(ticks_df, overwrite=False))

    consume_ticks(spark, log, insert_batch, quarantine, progress, pace)
    tick_store.settle()


def upsert_ticks(
    spark: SparkSession,
    log: MessageLog,
    store: str,
    quarantine: str,
    progress: str,
    allow_list: Sequence[str] | DataFrame = GAME_MARKETS,
    pace: Pace = CATCH_UP,
) -> dict[int, int]:
    """Consume and upsert ticks for the allowed markets, with last-write-wins semantics per key.

    Logs and returns the number of records this run wrote from each log partition.
    """
    tick_store = open_store(spark, store)
    counts_by_partition: dict[int, int] = {}

    def upsert_batch(ticks_df: DataFrame, batch_id: str) -> None:
        allowed_df = filter_markets(ticks_df, allow_list)
        tick_store.upsert(with_write_mode(allowed_df, overwrite=True))
        for partition_id, record_count in sorted(
            allowed_df.groupBy("partition_id").count().collect()
        ):
            counts_by_partition[partition_id] = (
                counts_by_partition.get(partition_id, 0) + record_count
            )
            logger.info(
                "batch %s: %d records from partition %d",
                batch_id,
                record_count,
                partition_id,
            )

    consume_ticks(spark, log, upsert_batch, quarantine, progress, pace)
    tick_store.settle()
    return counts_by_partition


def ingest_feed_to_store(
    spark: SparkSession,
    source: str,
    log: MessageLog,
    store: str,
    quarantine: str,
    progress: str,
    allow_list: Sequence[str] | DataFrame = GAME_MARKETS,
    batch_size: int | None = None,
) -> None:
    """Publish all available frames, then consume them. Each stage resumes from its own checkpoint."""
    if isinstance(log, KafkaLog):
        # A new consumer would otherwise start at the latest offsets and skip the frames just published.
        log = replace(log, starting_offsets="earliest")
    trigger_config = replace(CATCH_UP, batch_size=batch_size)
    publish_frames(spark, source, log, f"{progress}/producer", trigger_config)
    upsert_ticks(
        spark,
        log,
        store,
        quarantine,
        f"{progress}/consumer",
        allow_list,
        trigger_config,
    )


def open_quotes(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table holding the latest quote for each market."""
    return KeyedTable(spark, path, LOGGED_TICK_SCHEMA, newest_per_market)


def track_quotes(
    spark: SparkSession,
    log: MessageLog,
    table: str,
    progress: str,
    pace: Pace = CATCH_UP,
) -> None:
    """Maintain the latest quote per market; late or redelivered ticks never replace a newer quote.

    Streaming state is bounded to one row per market, so no watermark is needed and late ticks are
    still processed.
    """
    quotes_table = open_quotes(spark, table)
    latest_df = newest_per_market(parse_ticks(log.stream(spark, pace.batch_size)))
    run_stream(
        latest_df,
        lambda updates_df, _: quotes_table.merge(updates_df),
        progress,
        pace,
        "update",
    )


def open_routed_ticks(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the routed ticks table, partitioned into route=clear, route=warned and route=unknown."""
    schema = build_schema(
        _LOGGED_PRICE, route=TEXT, english_name=TEXT, cautions=IntegerType()
    )
    return AppendOnlyTable(
        spark, path, schema, MESSAGE_KEY, "logged_at", split_by=["route"]
    )


def route_by_market(
    spark: SparkSession,
    log: MessageLog,
    read_markets: Callable[[], DataFrame],
    routes: str,
    quarantine: str,
    progress: str,
    pace: Pace = CATCH_UP,
) -> None:
    """Enrich ticks from the market table, routing warned and unknown markets to separate partitions.

    The market table is reloaded for each micro-batch, so a new warning takes effect without a
    restart. A redelivered message keeps its original route.
    """
    routed_table = open_routed_ticks(spark, routes)

    def route_batch(ticks_df: DataFrame, _: str) -> None:
        routed_table.add(route_ticks(ticks_df, read_markets()))

    consume_ticks(spark, log, route_batch, quarantine, progress, pace)


def read_live_candles(spark: SparkSession, path: str) -> DataFrame:
    """Read the current one-minute candles written by `track_candles`."""
    return _open_candles(spark, path).read()


def track_candles(
    spark: SparkSession,
    log: MessageLog,
    table: str,
    quarantine: str,
    progress: str,
    pace: Pace = CATCH_UP,
) -> None:
    """Maintain one-minute candles, correcting them when ticks arrive late or are overwritten.

    An overwritten price cannot be retracted from a high or low aggregate, so prices are persisted
    in a separate store and each micro-batch recomputes only the affected minutes.
    """
    price_store = open_store(spark, f"{table}/prices")
    candles_table = _open_candles(spark, table)
    minute_col = trade_period(MINUTE_MS).alias("minute")

    def update_candles(ticks_df: DataFrame, _: str) -> None:
        affected_minutes_df = ticks_df.select("code", minute_col).distinct()
        min_ts, max_ts = ticks_df.agg(
            F.min("trade_timestamp"), F.max("trade_timestamp")
        ).first()
        if min_ts is None:
            return
        # Literal bounds allow predicate pushdown, so the scan can skip files for other minutes.
        ts_bounds = max(min_ts - MINUTE_MS, -(2**63)), min(
            max_ts + MINUTE_MS, 2**63 - 1
        )

        def filter_affected_minutes(prices_df: DataFrame) -> DataFrame:
            in_range_df = prices_df.filter(F.col("trade_timestamp").between(*ts_bounds))
            return in_range_df.select("*", minute_col).join(
                affected_minutes_df, affected_minutes_df.columns, "left_semi"
            )

        price_store.upsert(with_write_mode(ticks_df, overwrite=True))
        hour_partitions = price_store.parts_of(ticks_df)
        minute_start = period_start(F.col("minute"), MINUTE_MS)
        recomputed_df = build_minute_candles(
            price_store.read(hour_partitions, filter_affected_minutes)
        ).withColumn("minute_start", minute_start)
        existing_df = candles_table.read(hour_partitions)
        is_affected = (
            existing_df.code == affected_minutes_df.code
        ) & existing_df.minute_start.eqNullSafe(minute_start)
        unchanged_df = existing_df.join(affected_minutes_df, is_affected, "left_anti")
        non_empty_df = recomputed_df.filter(F.col("ticks") > 0).select(_CANDLE.names)
        candles_table.replace_parts(
            unchanged_df.unionByName(non_empty_df), hour_partitions
        )

    consume_ticks(spark, log, update_candles, quarantine, progress, pace)
    price_store.settle()


def open_deduplicated_ticks(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the output table of `deduplicate_recent_ticks`."""
    return AppendOnlyTable(spark, path, _LOGGED_PRICE, MESSAGE_KEY, "logged_at")


def deduplicate_recent_ticks(
    spark: SparkSession,
    log: MessageLog,
    table: str,
    progress: str,
    horizon: timedelta = timedelta(minutes=10),
    pace: Pace = CATCH_UP,
) -> None:
    """Append valid ticks, dropping duplicates of a key already written within `horizon` of log time.

    Each micro-batch is compared only with stored ticks within the horizon of its own messages.
    Keys outside that window are ignored, so a very late duplicate is written again. A watermark
    would also expire old keys, but it would drop new keys from any partition that lags by more
    than the horizon.
    """
    output_table = open_deduplicated_ticks(spark, table)

    def deduplicate_batch(messages_df: DataFrame, _: str) -> None:
        with cached(
            parse_ticks(ensure_parallelism(messages_df)).select(_LOGGED_PRICE.names)
        ) as prices_df:
            ticks_df = first_wins(prices_df)
            recent_df = output_table.around(prices_df, horizon)
            key_conditions = [
                ticks_df[col_name] == recent_df[col_name] for col_name in TICK_KEY
            ]
            time_diff_us = F.unix_micros(ticks_df["logged_at"]) - F.unix_micros(
                recent_df["logged_at"]
            )
            within_horizon = F.abs(time_diff_us) <= horizon // timedelta(microseconds=1)
            output_table.add(
                ticks_df.join(
                    recent_df, [*key_conditions, within_horizon], "left_anti"
                ),
                has_copies=False,
            )

    run_stream(log.stream(spark, pace.batch_size), deduplicate_batch, progress, pace)


def consume_ticks(
    spark: SparkSession,
    log: MessageLog,
    store_ticks: Callable[[DataFrame, str], None],
    quarantine: str,
    progress: str,
    pace: Pace,
) -> None:
    """Decode each micro-batch once, quarantine invalid messages, and pass valid ticks to `store_ticks`."""
    dead_letter_table = open_dead_letters(spark, quarantine)

    def process_batch(messages_df: DataFrame, batch_id: str) -> None:
        with cached(decode_messages(ensure_parallelism(messages_df))) as decoded_df:
            dead_letter_table.add(get_rejected_messages(decoded_df))
            store_ticks(get_valid_ticks(decoded_df), batch_id)

    run_stream(log.stream(spark, pace.batch_size), process_batch, progress, pace)


def _open_candles(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark, path, _CANDLE, "hour", partition_hour(F.unix_millis("minute_start"))
    )
