"""Compact a landing folder's small files into a table with a few large files per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tickplay.functions.numbers import finite_or_null
from tickplay.functions.times import to_utc_date
from tickplay.sinks.versioned import VersionedTable
from tickplay.sources.landing import open_ingestion_log, ingest_new_files
from tickplay.sources.play_files import OK
from tickplay.sources.schemas import PLAY_SCHEMA, build_schema

# A day partition is fully rewritten once this many runs have appended to it.
MOST_RUNS_PER_DAY = 4


def open_compacted_plays(spark: SparkSession, table: str) -> VersionedTable:
    """Open the compacted plays table, in the report's schema and partitioned by UTC landing day."""
    schema = build_schema(PLAY_SCHEMA, landing_day=DateType())
    return VersionedTable(spark, f"{table}/plays", schema, "landing_day")


def read_compacted_files(spark: SparkSession, table: str) -> DataFrame:
    """Read the validation result of every file that has been compacted or skipped."""
    last_batch_id = _get_last_batch_id(open_compacted_plays(spark, table))
    return (
        open_ingestion_log(spark, f"{table}/files")
        .read()
        .filter(F.col("intake") <= last_batch_id)
    )


def compact_landing(spark: SparkSession, landing_folder: str, table: str) -> None:
    """Append the plays from valid files that have not been ingested yet. Source files are unchanged.

    Each run reads only new files, regardless of their dates. Commits are atomic, so after an
    interrupted run the next one neither loses nor duplicates a file.
    """
    plays = open_compacted_plays(spark, table)
    batch_id = _get_last_batch_id(plays) + 1
    landing = ingest_new_files(
        landing_folder, open_ingestion_log(spark, f"{table}/files"), batch_id
    )
    if landing.usable_files or landing.skipped_files:
        plays.append(
            landing.plays.withColumn("landing_day", to_utc_date("modified_at")),
            str(batch_id),
        )
    layout = plays.version().layout
    if fragmented_days := {
        day for day, writes in layout.items() if len(writes) >= MOST_RUNS_PER_DAY
    }:
        plays.replace_parts(plays.read(fragmented_days), fragmented_days)


def summarize_compaction(spark: SparkSession, table: str) -> DataFrame:
    """Return each day's merged and skipped file counts, stored play count and average balance."""
    is_merged = F.col("status") == OK
    files_by_day = read_compacted_files(spark, table).groupBy(
        to_utc_date("modified_at").alias("landing_day")
    )
    plays_by_day = open_compacted_plays(spark, table).read().groupBy("landing_day")
    file_counts = files_by_day.agg(
        F.count_if(is_merged).alias("merged_files"),
        F.count_if(~is_merged).alias("skipped_files"),
    )
    play_stats = plays_by_day.agg(
        F.count("*").alias("plays"),
        F.avg(finite_or_null("balance")).alias("avg_balance"),
    )
    return file_counts.join(play_stats, "landing_day", "left").fillna({"plays": 0})


def _get_last_batch_id(plays: VersionedTable) -> int:
    return int(plays.version().batch or 0)
