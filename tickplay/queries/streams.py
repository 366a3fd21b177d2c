"""Queries that run the streaming jobs over all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickplay.functions.json_text import parse_strict
from tickplay.jobs.report import read_report
from tickplay.jobs.ticks import open_store, seed_store
from tickplay.plans.report import ALL_PLAY_REPORT
from tickplay.session import scratch_folder
from tickplay.sources.message_log import FolderLog
from tickplay.sources.schemas import TICK_SCHEMA
from tickplay.sources.tables import lowercase_columns, read_table, table_path
from tickplay.streaming import alerts, boards, changes, plays, ticks


def play_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw posts as typed, deduplicated plays and return the landing table."""
    landing_dir, quarantine_dir, checkpoint_dir = _scratch_paths(
        spark, "landing", "quarantine", "progress"
    )
    plays.land_posts(
        spark,
        table_path(data_dir, "play_posts"),
        landing_dir,
        quarantine_dir,
        checkpoint_dir,
    )
    return lowercase_columns(plays.open_landed_posts(spark, landing_dir).read())


def play_posts_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts alongside a copy of the historical plays and publish the combined report."""
    landing_dir, quarantine_dir, results_dir, checkpoint_dir = _scratch_paths(
        spark, "landing", "quarantine", "results", "progress"
    )
    posts_path = table_path(data_dir, "play_posts")
    history_df = read_table(spark, data_dir, "game_plays")
    plays.posts_to_report(
        spark,
        posts_path,
        landing_dir,
        quarantine_dir,
        results_dir,
        checkpoint_dir,
        history_df,
    )
    return read_report(spark, results_dir)


def play_posts_to_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts alongside a copy of the historical plays and return the combined profiles."""
    scratch_dirs = _scratch_paths(spark, "landing", "quarantine", "tables", "progress")
    posts_path = table_path(data_dir, "play_posts")
    history_df = read_table(spark, data_dir, "game_plays")
    return plays.posts_to_profiles(spark, posts_path, *scratch_dirs, history_df)


def play_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the 11 snapshots that cover all plays and return their final state."""
    results_dir, checkpoint_dir = _scratch_paths(spark, "results", "progress")
    plays.update_report_incrementally(
        spark, table_path(data_dir, "game_plays"), results_dir, checkpoint_dir
    )
    return read_report(spark, results_dir, ALL_PLAY_REPORT)


def live_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top 100 players from raw posts and return the final leaderboard."""
    results_dir, checkpoint_dir = _scratch_paths(spark, "results", "progress")
    boards.track_leaderboard(
        spark, table_path(data_dir, "play_posts"), results_dir, checkpoint_dir
    )
    return boards.read_leaderboard(spark, results_dir)


def trending_coins_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the five most selected coins per one-hour sliding window and return all windows."""
    table_dir, checkpoint_dir = _scratch_paths(spark, "trending", "progress")
    boards.track_trending_coins(
        spark, table_path(data_dir, "game_plays"), table_dir, checkpoint_dir
    )
    return boards.read_trending_coins(spark, table_dir)


def coin_demand_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join posts with ticker frames on coin and 10-minute window and return all windows."""
    table_dir, checkpoint_dir = _scratch_paths(spark, "demand", "progress")
    posts_path = table_path(data_dir, "play_posts")
    frames_path = table_path(data_dir, "ticker_feed")
    boards.track_coin_demand(spark, posts_path, frames_path, table_dir, checkpoint_dir)
    return boards.read_coin_demand(spark, table_dir)


def tick_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every frame to a log and return the messages with three parsed payload fields."""
    log_dir, checkpoint_dir = _scratch_paths(spark, "log", "progress")
    log = FolderLog(log_dir)
    ticks.publish_frames(
        spark, table_path(data_dir, "ticker_feed"), log, checkpoint_dir
    )
    payload_schema = (
        "struct<code: string, trade_timestamp: bigint, trade_price: double>"
    )
    parsed_fields = F.inline(F.array(parse_strict("payload", payload_schema)))
    messages_df = log.read(spark).withColumnRenamed("msg_offset", "frame_id")
    return messages_df.select("frame_id", "message_key", "payload", parsed_fields)


def tick_first_wins_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert ticks for all markets into a copy of the store (first write wins per key)."""
    store_dir, quarantine_dir, checkpoint_dir = _scratch_paths(
        spark, "store", "quarantine", "progress"
    )
    store = seed_store(read_table(spark, data_dir, "tick_store"), store_dir)
    ticks.insert_ticks(
        spark, _open_message_log(data_dir), store_dir, quarantine_dir, checkpoint_dir
    )
    return store.read().select(TICK_SCHEMA.names)


def tick_last_wins_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ticks for allowlisted markets into a copy of the store (last write wins per key)."""
    store_dir, quarantine_dir, checkpoint_dir = _scratch_paths(
        spark, "store", "quarantine", "progress"
    )
    store = seed_store(read_table(spark, data_dir, "tick_store"), store_dir)
    ticks.upsert_ticks(
        spark, _open_message_log(data_dir), store_dir, quarantine_dir, checkpoint_dir
    )
    return store.read().select(TICK_SCHEMA.names)


def tick_store_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ticks for allowlisted markets into a copy of the store and return the change feed."""
    store_dir, feed_dir, quarantine_dir, checkpoint_dir = _scratch_paths(
        spark, "store", "feed", "quarantine", "progress"
    )
    seed_store(read_table(spark, data_dir, "tick_store"), store_dir)
    changes.publish_store_changes(
        spark,
        _open_message_log(data_dir),
        store_dir,
        feed_dir,
        quarantine_dir,
        checkpoint_dir,
    )
    return changes.open_change_feed(spark, feed_dir).read().drop("logged_at")


def tick_feed_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the frames, consume them into an empty store, and return its contents."""
    log_dir, store_dir, quarantine_dir, checkpoint_dir = _scratch_paths(
        spark, "log", "store", "quarantine", "progress"
    )
    frames_path = table_path(data_dir, "ticker_feed")
    ticks.ingest_feed_to_store(
        spark,
        frames_path,
        FolderLog(log_dir),
        store_dir,
        quarantine_dir,
        checkpoint_dir,
    )
    return open_store(spark, store_dir).read().select(TICK_SCHEMA.names)


def tick_dedup_horizon_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate ticks that arrive within 10 minutes and return the remaining ticks."""
    table_dir, checkpoint_dir = _scratch_paths(spark, "passed", "progress")
    ticks.deduplicate_recent_ticks(
        spark, _open_message_log(data_dir), table_dir, checkpoint_dir
    )
    return ticks.open_deduplicated_ticks(spark, table_dir).read().drop("logged_at")


def tick_market_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route ticks by market warning status and return the ticks from all routes."""
    routes_dir, quarantine_dir, checkpoint_dir = _scratch_paths(
        spark, "routes", "quarantine", "progress"
    )
    markets_df = read_table(spark, data_dir, "market_codes")
    ticks.route_by_market(
        spark,
        _open_message_log(data_dir),
        lambda: markets_df,
        routes_dir,
        quarantine_dir,
        checkpoint_dir,
    )
    return ticks.open_routed_ticks(spark, routes_dir).read().drop("logged_at")


def latest_quotes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest quote per market and return the final quotes."""
    table_dir, checkpoint_dir = _scratch_paths(spark, "quotes", "progress")
    ticks.track_quotes(spark, _open_message_log(data_dir), table_dir, checkpoint_dir)
    return ticks.open_quotes(spark, table_dir).read().select(TICK_SCHEMA.names)


def price_candles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update one-minute OHLC candles and return their final state."""
    table_dir, quarantine_dir, checkpoint_dir = _scratch_paths(
        spark, "candles", "quarantine", "progress"
    )
    ticks.track_candles(
        spark, _open_message_log(data_dir), table_dir, quarantine_dir, checkpoint_dir
    )
    return ticks.read_live_candles(spark, table_dir)


def price_jump_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price jumps of more than 2% in the ticker feed and return all alerts."""
    table_dir, checkpoint_dir = _scratch_paths(spark, "jumps", "progress")
    alerts.raise_jump_alerts(
        spark, table_path(data_dir, "ticker_feed"), table_dir, checkpoint_dir
    )
    return alerts.open_alerts(spark, table_dir).read()


def _open_message_log(data_dir: str) -> FolderLog:
    return FolderLog(table_path(data_dir, "tick_messages"))


def _scratch_paths(spark: SparkSession, *names: str) -> list[str]:
    root = scratch_folder(spark, "stream")
    return [f"{root}/{name}" for name in names]
