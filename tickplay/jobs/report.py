"""Clickstream report job: reads a landing folder and publishes JSON snapshots."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickplay.plans.report import (
    FULL_REPORT,
    Snapshot,
    unpivot_measures,
    finalize_aggregates,
    build_published_schema,
    tally,
)
from tickplay.sinks.snapshots import publish_snapshot, publish_snapshots, read_snapshots
from tickplay.sources.landing import (
    LandingResult,
    load_landing_folder,
    get_skipped_files,
)
from tickplay.sources.schemas import LONG, TEXT, build_schema

log = logging.getLogger(__name__)

SKIPPED_FILES = "skipped_files"
_SKIPPED_FILE_SCHEMA = build_schema(
    file_path=TEXT, status=TEXT, size_bytes=LONG, reason=TEXT
)


def publish_report(
    spark: SparkSession,
    input_folder: str,
    results_folder: str,
    snapshots: Sequence[Snapshot] = FULL_REPORT,
    audit_folder: str | None = None,
) -> LandingResult:
    """Read all plays under `input_folder` and overwrite the snapshots in `results_folder`.

    The input file audit is written to `audit_folder`, which defaults to `<results_folder>/audit`.
    If there are no valid input files, the existing snapshots are kept.
    """
    audit_folder = audit_folder or default_audit_folder(results_folder)
    landing = load_and_audit(spark, input_folder, audit_folder)
    if landing.usable_files:
        publish_tallies(tally(landing.plays, snapshots), results_folder, snapshots)
    else:
        log.warning(
            "no usable files in %s; keeping the earlier snapshots", input_folder
        )
    return landing


def load_and_audit(
    spark: SparkSession, input_folder: str, audit_folder: str
) -> LandingResult:
    """Load a landing folder, and list every invalid file with its reason in `skipped_files.json`.

    Validation results are cached alongside it, so the next run does not revalidate the same files.
    """
    landing = load_landing_folder(spark, input_folder, f"{audit_folder}/verdicts")
    publish_skipped_files(landing.audit, landing.skipped_files, audit_folder)
    return landing


def default_audit_folder(results_folder: str) -> str:
    """Return the default folder for a report's input file audit."""
    return f"{results_folder}/audit"


def publish_skipped_files(
    validation_results: DataFrame, skipped_count: int, audit_folder: str
) -> None:
    """Overwrite the list of all skipped files, and log a warning if this run skipped any."""
    publish_snapshot(get_skipped_files(validation_results), audit_folder, SKIPPED_FILES)
    if skipped_count:
        log.warning(
            "skipped %d files; see %s/%s.json",
            skipped_count,
            audit_folder,
            SKIPPED_FILES,
        )


def read_skipped_files(spark: SparkSession, audit_folder: str) -> DataFrame:
    """Read the published list of skipped files."""
    return read_snapshots(spark, audit_folder, [SKIPPED_FILES], _SKIPPED_FILE_SCHEMA)


def publish_tallies(
    partial_aggregates: DataFrame, results_folder: str, snapshots: Sequence[Snapshot]
) -> None:
    """Finalize `partial_aggregates` and overwrite the files of `snapshots` with the results."""
    names = [snapshot.name for snapshot in snapshots]
    publish_snapshots(
        finalize_aggregates(partial_aggregates, snapshots), results_folder, names
    )


def read_published(
    spark: SparkSession, results_folder: str, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Read snapshots using their published schema."""
    names = [snapshot.name for snapshot in snapshots]
    return read_snapshots(
        spark, results_folder, names, build_published_schema(snapshots)
    )


def read_report(
    spark: SparkSession,
    results_folder: str,
    snapshots: Sequence[Snapshot] = FULL_REPORT,
) -> DataFrame:
    """Read the published report in long format: one `value` per `snapshot`, `group_key` and `measure`."""
    snapshot_name = F.substring_index("_metadata.file_name", ".", 1)
    published = read_published(spark, results_folder, snapshots).withColumn(
        "snapshot", snapshot_name
    )
    return unpivot_measures(published, snapshots)
