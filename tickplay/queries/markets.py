"""Queries on the market list."""

from pyspark.sql import DataFrame, SparkSession

from tickplay.jobs.markets import (
    flatten_feed,
    open_market_table,
    write_market_history,
    upsert_markets,
)
from tickplay.operators.shaping import ensure_parallelism
from tickplay.plans import markets
from tickplay.session import scratch_folder
from tickplay.sources.tables import read_table, read_tables


def market_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the market table and return the updated table."""
    output_dir = scratch_folder(spark, "markets")
    open_market_table(spark, f"{output_dir}/table").seed(
        read_table(spark, data_dir, "market_codes")
    )
    return upsert_markets(
        _read_feed(spark, data_dir), f"{output_dir}/table", f"{output_dir}/unusable"
    )


def market_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid fetches into one typed row per element and report invalid fetches."""
    return flatten_feed(
        _read_feed(spark, data_dir), scratch_folder(spark, "unusable-fetches")
    )


def market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of each market's names and flags with validity intervals (SCD Type 2)."""
    return write_market_history(
        _read_feed(spark, data_dir), scratch_folder(spark, "market-history")
    )


def market_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markets that are new, changed or delisted according to the latest valid fetch."""
    return markets.detect_table_drift(
        *read_tables(spark, data_dir, "market_feed", "market_codes")
    )


def ticks_by_warning_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks by market and the exchange warning state at trade time."""
    ticks = read_table(spark, data_dir, "tick_store")
    return markets.aggregate_ticks_by_warning_state(ticks, _read_feed(spark, data_dir))


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "market_feed"))
