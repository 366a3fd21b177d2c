"""Clickstream pipeline: ingest posts into the landing folder as plays and refresh the report."""

from pyspark.sql import DataFrame, SparkSession

from tickplay.folders import DATA_FILES_ONLY_CONF, Folder
from tickplay.functions.times import to_utc_date
from tickplay.jobs.plays import (
    read_landed_plays,
    write_daily_report,
    write_player_profiles,
    write_typed_plays,
)
from tickplay.jobs.report import (
    default_audit_folder,
    publish_report,
    publish_skipped_files,
    publish_tallies,
)
from tickplay.operators.shaping import cached, create_empty_df, ensure_parallelism
from tickplay.plans.posts import (
    QUARANTINED_POST_SCHEMA,
    get_accepted_plays,
    decode_posts,
    get_rejected_posts,
)
from tickplay.plans.report import (
    ALL_PLAY_REPORT,
    merge_aggregates,
    tally,
    build_aggregate_schema,
)
from tickplay.session import materialize, temporary_scratch
from tickplay.sinks.ledger import AppendOnlyTable
from tickplay.sinks.versioned import VersionedTable
from tickplay.sources.file_sets import get_base_folder, relative_input_path
from tickplay.sources.landing import (
    LandingResult,
    is_ignored_by_spark,
    open_ingestion_log,
    ingest_new_files,
)
from tickplay.sources.schemas import POST_SCHEMA, POSTED_PLAY_SCHEMA, TEXT, build_schema
from tickplay.sources.tables import stream_binary_files, stream_parquet
from tickplay.streaming.runner import CATCH_UP, Pace, run_stream


def open_landed_posts(spark: SparkSession, landing_dir: str) -> AppendOnlyTable:
    """Open the table of plays ingested from posts, with the column names the report declares.

    Any file in the landing folder counts as landed, so new files are staged outside it.
    """
    path = f"{landing_dir}/posts"
    return AppendOnlyTable(
        spark, path, POSTED_PLAY_SCHEMA, ["post_id"], "received_at", staging="../.."
    )


def open_rejected_posts(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the quarantine table: one row per post without a valid play, including its raw body."""
    return AppendOnlyTable(
        spark, path, QUARANTINED_POST_SCHEMA, ["post_id"], "received_at"
    )


def land_posts(
    spark: SparkSession,
    source_path: str,
    landing_dir: str,
    quarantine_path: str,
    checkpoint_dir: str,
    trigger: Pace = CATCH_UP,
) -> None:
    """Ingest or quarantine each post exactly once, despite duplicate or late delivery."""
    landed_table = open_landed_posts(spark, landing_dir)
    quarantine_table = open_rejected_posts(spark, quarantine_path)

    def process_batch(posts: DataFrame, _: str) -> None:
        with cached(decode_posts(ensure_parallelism(posts))) as decoded_posts:
            quarantine_table.add(get_rejected_posts(decoded_posts))
            landed_table.add(
                get_accepted_plays(decoded_posts).toDF(*POSTED_PLAY_SCHEMA.names)
            )

    run_stream(
        stream_parquet(spark, source_path, POST_SCHEMA, trigger.batch_size),
        process_batch,
        checkpoint_dir,
        trigger,
    )


def posts_to_report(
    spark: SparkSession,
    source_path: str,
    landing_dir: str,
    quarantine_path: str,
    results_dir: str,
    checkpoint_dir: str,
    historical_plays: DataFrame | None = None,
) -> LandingResult:
    """Ingest all available posts, then refresh the full report from the landing folder.

    If given, `historical_plays` are first backfilled into the landing folder, only once.
    """
    _backfill_earlier_plays(spark, historical_plays, landing_dir)
    land_posts(spark, source_path, landing_dir, quarantine_path, checkpoint_dir)
    return publish_report(spark, landing_dir, results_dir)


def posts_to_profiles(
    spark: SparkSession,
    source_path: str,
    landing_dir: str,
    quarantine_path: str,
    tables_dir: str,
    checkpoint_dir: str,
    historical_plays: DataFrame | None = None,
) -> DataFrame:
    """Ingest all available posts, refresh the derived tables, and return the player profiles.

    Writes `typed_plays`, `daily_report` and `profiles` under `tables_dir`. The first two are only
    recomputed for days whose landed row count has changed since the last successful run.
    """
    _backfill_earlier_plays(spark, historical_plays, landing_dir)
    land_posts(spark, source_path, landing_dir, quarantine_path, checkpoint_dir)
    plays = read_landed_plays(spark, Folder(spark, landing_dir).create().path)
    daily_counts = materialize(
        plays.groupBy(to_utc_date("received_at").alias("day")).count(), "day-sizes"
    )
    processed_days_table = VersionedTable(
        spark, f"{tables_dir}/days_done", daily_counts.schema
    )
    if changed_days := [
        row.day for row in daily_counts.exceptAll(processed_days_table.read()).collect()
    ]:
        write_typed_plays(plays, f"{tables_dir}/typed_plays", changed_days)
        write_daily_report(plays, f"{tables_dir}/daily_report", changed_days)
        processed_days_table.replace(daily_counts)
    return write_player_profiles(plays, f"{tables_dir}/profiles")


def update_report_incrementally(
    spark: SparkSession,
    input_dir: str,
    results_dir: str,
    checkpoint_dir: str,
    trigger: Pace = CATCH_UP,
) -> None:
    """Replace the eleven all-play snapshots after each batch of new files, reading each file once.

    Files are validated, and invalid ones reported, as in `publish_report`. Files that Spark's file
    source ignores are ingested with the next batch, or when the stream ends.

    Running aggregates are stored under `checkpoint_dir`. The top-decile snapshots cannot be
    maintained incrementally, because any new play can shift their threshold.
    """
    aggregates_table = VersionedTable(
        spark, f"{checkpoint_dir}/tallies", build_aggregate_schema(ALL_PLAY_REPORT)
    )
    ingestion_log = open_ingestion_log(spark, f"{checkpoint_dir}/files")

    def ingest_batch(batch_files: DataFrame) -> None:
        def select_files_to_ingest(files: DataFrame) -> DataFrame:
            discovered_files = files.filter(~is_ignored_by_spark()).join(
                batch_files, "file_path", "left_semi"
            )
            return discovered_files.unionByName(files.filter(is_ignored_by_spark()))

        with temporary_scratch(spark):
            result = ingest_new_files(
                input_dir,
                ingestion_log,
                aggregates_table.version().number + 1,
                select_files_to_ingest,
            )
            if result.usable_files:
                partial_aggregates = aggregates_table.read().unionByName(
                    tally(result.plays, ALL_PLAY_REPORT)
                )
                aggregates_table.replace(merge_aggregates(partial_aggregates))
            elif result.skipped_files:
                aggregates_table.replace(aggregates_table.read())
        publish_skipped_files(
            ingestion_log.read(),
            result.skipped_files,
            default_audit_folder(results_dir),
        )
        if not aggregates_table.read().isEmpty():
            publish_tallies(aggregates_table.read(), results_dir, ALL_PLAY_REPORT)

    file_path_col = relative_input_path(
        get_base_folder(spark, Folder(spark, input_dir))
    ).alias("file_path")
    file_stream = stream_binary_files(spark, input_dir, trigger.batch_size).select(
        file_path_col
    )
    run_stream(
        file_stream,
        lambda files, _: ingest_batch(files),
        f"{checkpoint_dir}/stream",
        trigger,
    )
    ingest_batch(create_empty_df(spark, build_schema(file_path=TEXT)))


def _backfill_earlier_plays(
    spark: SparkSession, plays: DataFrame | None, landing_dir: str
) -> None:
    folder = Folder(spark, landing_dir)
    if plays is not None and not folder.exists("earlier"):
        with folder.staging("..") as staging_dir:
            plays.write.options(**DATA_FILES_ONLY_CONF).parquet(
                folder.locate(staging_dir)
            )
            folder.move_new(staging_dir, "earlier")
