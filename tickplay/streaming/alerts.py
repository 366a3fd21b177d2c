"""Alerts on sudden price jumps in the live ticker frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickplay.functions.times import MINUTE_MS, partition_hour
from tickplay.operators.shaping import cached
from tickplay.plans.frames import (
    FRAME_ORDER,
    is_jump,
    filter_live_trades,
    compute_price_move_updates,
)
from tickplay.sinks.keyed import KeyedTable
from tickplay.sinks.ledger import AppendOnlyTable
from tickplay.sinks.versioned import VersionedTable
from tickplay.sources.schemas import (
    DOUBLE,
    FRAME_SCHEMA,
    INSTANT,
    LONG,
    TEXT,
    build_schema,
)
from tickplay.sources.tables import stream_parquet
from tickplay.streaming.runner import CATCH_UP, Pace, run_stream

_MARKET_FRAME_SCHEMA = build_schema(frame_id=LONG, code=TEXT, received_at=INSTANT)
_TRADE_SCHEMA = build_schema(_MARKET_FRAME_SCHEMA, trade_price=DOUBLE)
_ALERT_SCHEMA = build_schema(
    _MARKET_FRAME_SCHEMA, previous_price=DOUBLE, trade_price=DOUBLE, price_ratio=DOUBLE
)
# A market's latest trade, plus the time of its first trade in epoch milliseconds.
_LAST_TRADE_SCHEMA = build_schema(_TRADE_SCHEMA, first_ms=LONG)
_INITIAL_MARGIN_MS = 10 * MINUTE_MS


def open_alerts(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table written by `raise_jump_alerts`, with one row per unretracted alert."""
    return VersionedTable(
        spark, path, _ALERT_SCHEMA, "hour", partition_hour(F.unix_millis("received_at"))
    )


def raise_jump_alerts(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_dir: str,
    trigger: Pace = CATCH_UP,
) -> None:
    """Raise an alert when a price moves more than 2% between consecutive live frames.

    In-order frames are compared only with their market's latest trade. A late frame is inserted
    between its stored neighbours: it may raise an alert, and the next frame's alert is raised,
    updated or retracted. The result is therefore independent of batch boundaries and batch order.
    """
    alerts_table = open_alerts(spark, table_path)
    history_table = AppendOnlyTable(
        spark, f"{table_path}/trades", _TRADE_SCHEMA, ["frame_id"], "received_at"
    )
    last_trades_table = KeyedTable(
        spark, f"{table_path}/last_trades", _LAST_TRADE_SCHEMA, _get_latest_trades
    )

    def process_batch(trades: DataFrame, _: str) -> None:
        last_trades = last_trades_table.read()
        stored_df = last_trades.select(_TRADE_SCHEMA.names).union(
            _find_late_trade_neighbours(trades, last_trades, history_table)
        )
        flagged_df = trades.withColumn("is_new", F.lit(True)).union(
            stored_df.select("*", F.lit(False))
        )
        deduplicated_df = flagged_df.groupBy(_TRADE_SCHEMA.names).agg(
            F.max("is_new").alias("is_new")
        )
        with cached(deduplicated_df), cached(
            compute_price_move_updates(deduplicated_df)
        ) as price_moves:
            if hour_partitions := alerts_table.parts_of(price_moves):
                unchanged_alerts = alerts_table.read(hour_partitions).join(
                    price_moves, "frame_id", "left_anti"
                )
                new_alerts = price_moves.filter(is_jump(F.col("price_ratio")))
                alerts_table.replace_parts(
                    unchanged_alerts.unionByName(new_alerts), hour_partitions
                )
        history_table.add(trades, has_copies=False)
        last_trades_table.merge(
            trades.withColumn("first_ms", F.unix_millis("received_at"))
        )

    frames = stream_parquet(spark, source_path, FRAME_SCHEMA, trigger.batch_size)
    run_stream(
        filter_live_trades(frames).select(_TRADE_SCHEMA.names),
        process_batch,
        checkpoint_dir,
        trigger,
    )


def _get_latest_trades(rows: DataFrame) -> DataFrame:
    latest_trade = F.max(F.struct(*FRAME_ORDER, "trade_price")).alias("last")
    aggregated_df = rows.groupBy("code").agg(
        latest_trade, F.min("first_ms").alias("first_ms")
    )
    return aggregated_df.select("code", "last.*", "first_ms")


def _find_late_trade_neighbours(
    trades: DataFrame, last_trades: DataFrame, history_table: AppendOnlyTable
) -> DataFrame:
    """Return a set of stored trades that includes the predecessor and successor of each late trade.

    The scanned time range expands until, for every market with late trades, each side either
    contains a neighbouring trade or reaches the boundary of that market's history.
    """
    sort_key = F.struct(*FRAME_ORDER)
    received_ms = F.unix_millis("received_at")
    stored_bounds = last_trades.select(
        "code", "first_ms", received_ms.alias("last_ms"), sort_key.alias("reached")
    )
    batch_bounds = trades.groupBy("code").agg(
        F.min(sort_key).alias("start"),
        F.min(received_ms).alias("from_ms"),
        F.max(received_ms).alias("to_ms"),
    )
    late_markets = batch_bounds.join(stored_bounds, "code").filter(
        F.col("start") <= F.col("reached")
    )
    with cached(
        late_markets.withColumn("to_ms", F.least("to_ms", "last_ms"))
    ) as late_ranges:
        bound_exprs = (
            F.min("from_ms"),
            F.max("to_ms"),
            F.min("first_ms"),
            F.max("last_ms"),
        )
        from_ms, to_ms, first_ms, last_ms = late_ranges.agg(*bound_exprs).first()
        margin_ms = _INITIAL_MARGIN_MS
        while from_ms is not None:
            start_ms, end_ms = max(from_ms - margin_ms, first_ms), min(
                to_ms + margin_ms, last_ms
            )
            candidates = history_table.between(start_ms, end_ms)
            candidate_bounds = candidates.groupBy("code").agg(
                F.min(received_ms).alias("min"), F.max(received_ms).alias("max")
            )
            covers_start = (F.col("min") < F.col("from_ms")) | (
                F.col("first_ms") >= start_ms
            )
            covers_end = (F.col("max") > F.col("to_ms")) | (F.col("last_ms") <= end_ms)
            is_covered = (covers_start & covers_end).eqNullSafe(True)
            if (
                late_ranges.join(candidate_bounds, "code", "left")
                .filter(~is_covered)
                .isEmpty()
            ):
                return candidates
            margin_ms *= 8
    return trades.limit(0)
