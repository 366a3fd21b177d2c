"""Ingestion of landing folders that may contain corrupt, unrelated or schema-mismatched files.

Spark's `ignoreCorruptFiles` would silently drop such files, partially read a corrupt one, and miss
a type mismatch in any scan that prunes the affected column. Instead, tasks validate each file once
by content alone, the results are persisted, and Spark's Parquet scan reads only the valid files.
"""

import shutil
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickplay.folders import Folder
from tickplay.operators.picking import first_per_key
from tickplay.operators.shaping import create_empty_df
from tickplay.session import materialize, scratch_folder
from tickplay.sinks.versioned import VersionedTable
from tickplay.sources.file_sets import (
    LISTED_FILE,
    resolve_arrow_location,
    get_base_folder,
    list_files,
    relative_input_path,
)
from tickplay.sources.play_files import OK, VALIDATION_RESULT_SCHEMA, validate_files
from tickplay.sources.schemas import INSTANT, LONG, PLAY_SCHEMA, TEXT, build_schema
from tickplay.sources.tables import lowercase_columns

_LOADED_PLAY_SCHEMA = build_schema(
    build_schema(file_path=TEXT, modified_at=INSTANT), PLAY_SCHEMA
)
# Paths that Spark's scan rejects or treats as glob patterns, even when passed explicitly.
_UNSCANNABLE_PATH_PATTERN = (
    r"(^|/)([_.][^/]*\z|_spark_metadata/)|\._COPYING_\z|:[^/]*\z|[\[\]{}*?\\]"
)


@dataclass(frozen=True)
class LandingResult:
    """Validation results for a set of landing files, and the plays loaded from the valid ones.

    `plays` has the source file's `file_path` and `modified_at`, plus the declared columns with
    lowercase names. Missing columns are null and extra columns are dropped.
    """

    plays: DataFrame
    audit: DataFrame
    usable_files: int
    skipped_files: int

    @property
    def skipped(self) -> DataFrame:
        """The skipped files, each with the reason it was not loaded."""
        return get_skipped_files(self.audit)


def load_landing_folder(
    spark: SparkSession, folder: str, audit_path: str | None = None
) -> LandingResult:
    """Validate and load all files currently under `folder`, regardless of name or depth.

    Validation results are stored in the table at `audit_path`. Files already recorded there with
    the same size and modification time are not revalidated.
    """
    root = Folder(spark, folder)
    table = VersionedTable(
        spark, audit_path or scratch_folder(spark, "verdicts"), VALIDATION_RESULT_SCHEMA
    )
    files_df = list_files(spark, root)
    previous_df = table.read()
    unchanged_df = previous_df.join(files_df, LISTED_FILE.names, "left_semi")
    new_df = files_df.join(previous_df, LISTED_FILE.names, "left_anti")
    table.replace(unchanged_df.unionByName(_validate_landing_files(root, new_df)))
    return _load_valid_files(root, table.read())


def open_ingestion_log(spark: SparkSession, path: str) -> VersionedTable:
    """Open the `ingest_new_files` log of each file's validation result and run ID (`intake`)."""
    return VersionedTable(
        spark, path, build_schema(VALIDATION_RESULT_SCHEMA, intake=LONG)
    )


def ingest_new_files(
    folder: str,
    ingestion_log: VersionedTable,
    run_id: int,
    file_filter: Callable[[DataFrame], DataFrame] = lambda files_df: files_df,
) -> LandingResult:
    """Validate, log and load the files that pass `file_filter` and that no earlier run ingested.

    The caller commits `run_id` together with the output it derives from the plays. If it fails
    before committing, it retries with the same ID and gets these files again, so each path is
    processed exactly once.
    """
    root = Folder(ingestion_log.spark, folder)
    ingested_df = ingestion_log.read().filter(F.col("intake") < run_id)
    new_df = file_filter(list_files(ingestion_log.spark, root)).join(
        ingested_df, "file_path", "left_anti"
    )
    ingestion_log.replace(
        ingested_df.unionByName(
            _validate_landing_files(root, new_df).withColumn("intake", F.lit(run_id))
        )
    )
    return _load_valid_files(
        root, ingestion_log.read().filter(F.col("intake") == run_id)
    )


def get_skipped_files(validation_df: DataFrame) -> DataFrame:
    """Return the path, status, size and reason for each file that failed validation."""
    invalid_df = validation_df.filter(F.col("status") != OK)
    return invalid_df.select("file_path", "status", "size_bytes", "reason")


def is_ignored_by_spark() -> Column:
    """Return a predicate that matches the files Spark's built-in listing would skip."""
    return (F.col("size_bytes") == 0) | F.col("file_path").rlike(
        r"(^|/)[_.]|\._COPYING_(/|\z)"
    )


def _validate_landing_files(root: Folder, files_df: DataFrame) -> DataFrame:
    spark = files_df.sparkSession
    if not root.exists():
        return create_empty_df(spark, VALIDATION_RESULT_SCHEMA)
    fs, root_path = resolve_arrow_location(root)
    if root.is_file():
        return validate_files(files_df, lambda _: fs.open_input_file(root_path))
    repartitioned_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    validation_df = validate_files(
        repartitioned_df,
        lambda file: fs.open_input_file(f"{root_path}/{file['file_path']}"),
    )
    return validation_df.hint("rebalance")


def _load_valid_files(root: Folder, validation_df: DataFrame) -> LandingResult:
    spark = validation_df.sparkSession
    needs_copy = F.col("file_path").rlike(_UNSCANNABLE_PATH_PATTERN)
    # Planning any scan requires the file list on the driver anyway.
    files = validation_df.select("file_path", "status", needs_copy).collect()
    valid_files = [
        (path, is_unscannable) for path, status, is_unscannable in files if status == OK
    ]
    plays_df = create_empty_df(spark, _LOADED_PLAY_SCHEMA)
    if scannable_paths := [
        path for path, is_unscannable in valid_files if not is_unscannable
    ]:
        base = get_base_folder(spark, root)
        scan_df = _scan(spark, [f"{base.path}/{path}" for path in scannable_paths])
        with_metadata_df = scan_df.select(
            relative_input_path(base), "_metadata.file_modification_time", "*"
        )
        plays_df = plays_df.union(with_metadata_df)
    if len(scannable_paths) < len(valid_files):
        unscannable_df = validation_df.filter((F.col("status") == OK) & needs_copy)
        plays_df = plays_df.union(_read_via_staged_copies(root, unscannable_df))
    return LandingResult(
        lowercase_columns(plays_df),
        validation_df,
        len(valid_files),
        len(files) - len(valid_files),
    )


def _read_via_staged_copies(root: Folder, files_df: DataFrame) -> DataFrame:
    """Copy files in parallel to scratch storage under Spark-safe names, then read the copies."""
    spark = files_df.sparkSession
    staging_folder = Folder(spark, scratch_folder(spark, "landed-copies")).create()
    source_fs, source_dir = resolve_arrow_location(get_base_folder(spark, root))
    target_fs, target_dir = resolve_arrow_location(staging_folder)

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                with (
                    source_fs.open_input_file(
                        f"{source_dir}/{file['file_path']}"
                    ) as src,
                    target_fs.open_output_stream(
                        f"{target_dir}/{file['file_name']}"
                    ) as dst,
                ):
                    shutil.copyfileobj(src, dst)
            yield batch

    mapping_df = files_df.select(
        "file_path", "modified_at", F.sha2("file_path", 256).alias("file_name")
    )
    repartitioned_df = mapping_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    copied_df = materialize(
        repartitioned_df.mapInArrow(copy_files, mapping_df.schema), "copied-files"
    )
    scan_df = _scan(spark, [staging_folder.path]).select("_metadata.file_name", "*")
    return scan_df.join(copied_df, "file_name").select(_LOADED_PLAY_SCHEMA.names)


def _scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    reader = spark.read.schema(PLAY_SCHEMA).options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    return reader.parquet(*paths, recursiveFileLookup=True)


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Return files whose content duplicates an earlier file, with the original's `first_path`.

    The loader counts their plays once per path. Only digests are shuffled, never file contents.
    """
    digests_df = files_df.filter(F.octet_length("file_bytes") > 0).select(
        "file_path",
        "modified_at",
        F.octet_length("file_bytes").cast("bigint").alias("size_bytes"),
        F.sha2("file_bytes", 256).alias("digest"),
    )
    digests_df = materialize(digests_df, "file-digests")
    originals_df = first_per_key(digests_df, ["digest"], ["modified_at", "file_path"])
    joined_df = digests_df.join(
        originals_df.select("digest", F.col("file_path").alias("first_path")), "digest"
    )
    return joined_df.filter(F.col("file_path") != F.col("first_path")).drop("digest")
