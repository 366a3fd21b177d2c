"""Batch queries on the message log."""

from pyspark.sql import DataFrame, SparkSession

from tickplay.jobs.ticks import merge_log_into_store, seed_store, write_dead_letters
from tickplay.operators.shaping import ensure_parallelism
from tickplay.plans import tick_audit
from tickplay.plans.ticks import (
    encode_frames,
    first_wins,
    filter_markets,
    deduplicate_ticks,
    parse_ticks,
)
from tickplay.session import scratch_folder
from tickplay.sources.schemas import TICK_SCHEMA
from tickplay.sources.tables import read_table


def tick_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each frame to the producer's JSON message format, for backfills."""
    return encode_frames(read_table(spark, data_dir, "ticker_feed"))


def tick_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid messages into typed ticks with exact prices, dropping duplicate deliveries."""
    return parse_ticks(_read_messages(spark, data_dir)).distinct()


def tick_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated invalid messages and their rejection reasons to a dead-letter table."""
    return write_dead_letters(
        _read_messages(spark, data_dir), scratch_folder(spark, "dead-letters")
    )


def tick_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct valid messages that pass the upsert consumer's market allowlist."""
    return filter_markets(parse_ticks(_read_messages(spark, data_dir))).distinct()


def tick_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store from the log alone, keeping the first message per key."""
    return first_wins(parse_ticks(_read_messages(spark, data_dir))).select(
        TICK_SCHEMA.names
    )


def tick_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store from the log alone, keeping the last message per key."""
    return deduplicate_ticks(parse_ticks(_read_messages(spark, data_dir))).select(
        TICK_SCHEMA.names
    )


def tick_partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each partition's deliveries, duplicates, offset gaps and resume offset."""
    return tick_audit.partition_progress(_read_messages(spark, data_dir))


def tick_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store keys whose messages have conflicting values."""
    return tick_audit.write_conflicts(_read_messages(spark, data_dir))


def tick_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile log keys with the store by state: current, stale, foreign, lost or pending."""
    store_df = read_table(spark, data_dir, "tick_store")
    return tick_audit.reconcile_log_with_store(
        _read_messages(spark, data_dir), store_df
    )


def tick_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into a copy of the store and return insert and update counts per day."""
    store = seed_store(
        read_table(spark, data_dir, "tick_store"), scratch_folder(spark, "store")
    )
    return merge_log_into_store(_read_messages(spark, data_dir), store)


def tick_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate exchange-to-log latency percentiles per partition and day."""
    return tick_audit.compute_latency_percentiles(_read_messages(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "tick_messages"))
