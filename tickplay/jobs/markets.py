"""Jobs that maintain the market table and its history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tickplay.operators.picking import last_per_key
from tickplay.plans.markets import (
    FEED_ORDER,
    validate_fetches,
    history,
    latest_listings,
    listings,
    unusable_fetches,
    filter_valid_listings,
)
from tickplay.session import materialize
from tickplay.sinks.keyed import KeyedTable
from tickplay.sinks.ledger import AppendOnlyTable
from tickplay.sinks.versioned import VersionedTable
from tickplay.sources.schemas import INSTANT, LONG, MARKET_SCHEMA, TEXT, build_schema

log = logging.getLogger(__name__)


def open_market_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the market table. Rows record their source fetch, so stale fetches cannot overwrite them."""
    schema = build_schema(
        MARKET_SCHEMA, fetched_at=INSTANT, fetch_id=LONG, position=IntegerType()
    )
    return KeyedTable(spark, path, schema, latest_listings)


def open_rejected_fetches(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the table of rejected fetches and their reasons, deduplicated by `fetch_id`."""
    schema = build_schema(fetch_id=LONG, fetched_at=INSTANT, reason=TEXT)
    return AppendOnlyTable(spark, path, schema, ["fetch_id"], "fetched_at")


def upsert_markets(feed: DataFrame, table_path: str, report_path: str) -> DataFrame:
    """Upsert markets from all valid fetches and return the updated table.

    The whole feed is applied in a single commit, and rows are never deleted. Rejected fetches are
    recorded at `report_path`.
    """
    all_listings = listings(validate_fetches(feed))
    # Deduplicate to one row per market and one per rejected fetch in a single pass over the feed.
    flagged = all_listings.withColumn(
        "ignored", F.when(F.col("reason").isNotNull(), F.col("fetch_id"))
    )
    deduplicated = materialize(
        last_per_key(flagged, ["market", "ignored"], FEED_ORDER), "listings"
    )
    _record_rejected_fetches(deduplicated, report_path)
    table = open_market_table(feed.sparkSession, table_path)
    table.merge(filter_valid_listings(deduplicated))
    return table.read().select(MARKET_SCHEMA.names)


def flatten_feed(feed: DataFrame, report_path: str) -> DataFrame:
    """Explode valid fetches into typed listing rows, and record rejected fetches at `report_path`."""
    all_listings = materialize(listings(validate_fetches(feed)), "listings")
    _record_rejected_fetches(all_listings, report_path)
    return filter_valid_listings(all_listings)


def write_market_history(feed: DataFrame, path: str) -> DataFrame:
    """Overwrite the market version history table and return it."""
    history_df = history(feed)
    table = VersionedTable(feed.sparkSession, path, history_df.schema)
    table.replace(history_df)
    return table.read()


def _record_rejected_fetches(all_listings: DataFrame, path: str) -> None:
    open_rejected_fetches(all_listings.sparkSession, path).add(
        unusable_fetches(all_listings)
    )
    log.info("unusable fetches are listed with their reasons in %s", path)
