"""Change data capture (CDC) feed of the price store, for downstream caches and replicas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickplay.functions.times import partition_hour
from tickplay.jobs.ticks import open_store, get_store_partitions
from tickplay.operators.picking import last_per_key
from tickplay.operators.shaping import cached
from tickplay.plans.tick_changes import (
    CHANGE_SCHEMA,
    KEY_VERSION_SCHEMA,
    detect_changes,
    with_revision,
)
from tickplay.plans.ticks import (
    GAME_MARKETS,
    MESSAGE_KEY,
    TICK_KEY,
    with_write_mode,
    filter_markets,
)
from tickplay.sinks.keyed import KeyedTable
from tickplay.sinks.versioned import VersionedTable
from tickplay.sources.message_log import MessageLog
from tickplay.streaming.runner import CATCH_UP, Pace
from tickplay.streaming.ticks import consume_ticks


def open_change_feed(spark: SparkSession, path: str) -> VersionedTable:
    """Open the change feed table: one row per insert or update, partitioned by trade hour."""
    return VersionedTable(
        spark,
        path,
        CHANGE_SCHEMA,
        "trade_hour",
        partition_hour(F.col("trade_timestamp")),
    )


def publish_store_changes(
    spark: SparkSession,
    message_log: MessageLog,
    store_path: str,
    feed_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    allow_list: Sequence[str] | DataFrame = GAME_MARKETS,
    trigger: Pace = CATCH_UP,
) -> None:
    """Upsert ticks for the allowed markets into the store and write every change to `feed_path`.

    After each batch the store has one row per key. A key's changes are derived from its stored
    messages and the row that existed before the first of them. Replaying a batch is therefore
    idempotent, and an out-of-order message still gets the correct revision.
    """
    store_table = open_store(spark, store_path)
    feed_table = open_change_feed(spark, feed_path)
    history_table = KeyedTable(
        spark,
        f"{feed_path}/history",
        KEY_VERSION_SCHEMA,
        _deduplicate_versions,
        "trade_hour",
        feed_table.part,
        TICK_KEY,
    )

    def process_batch(ticks: DataFrame, _: str) -> None:
        allowed_ticks = filter_markets(ticks, allow_list)
        hour_partitions = feed_table.parts_of(allowed_ticks)
        if not hour_partitions:
            return
        store_partitions = get_store_partitions(store_table, hour_partitions)
        batch_keys = allowed_ticks.select(*TICK_KEY).distinct()

        def filter_to_batch_keys(df: DataFrame) -> DataFrame:
            return df.join(batch_keys, batch_keys.columns, "left_semi")

        stored_ticks = store_table.read(store_partitions, filter_to_batch_keys)
        baseline_df = stored_ticks.drop("overwrites").withColumn("counts", F.lit(False))
        history_table.upsert(
            baseline_df.unionByName(allowed_ticks.withColumn("counts", F.lit(True)))
        )
        with cached(
            detect_changes(history_table.read(hour_partitions, filter_to_batch_keys))
        ) as detected_changes:
            unaffected_changes = feed_table.read(hour_partitions).join(
                batch_keys, batch_keys.columns, "left_anti"
            )
            feed_table.replace_parts(
                unaffected_changes.unionByName(with_revision(detected_changes)),
                hour_partitions,
            )
        store_table.merge(
            with_write_mode(allowed_ticks, overwrite=True), parts=store_partitions
        )

    consume_ticks(
        spark, message_log, process_batch, quarantine_path, checkpoint_dir, trigger
    )
    history_table.settle()


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return last_per_key(versions, [*TICK_KEY, *MESSAGE_KEY], ["counts"])
