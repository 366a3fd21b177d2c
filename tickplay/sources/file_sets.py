"""Recursive file listing as a DataFrame, with helpers for opening the files on executors.

Spark's built-in listing skips empty files and names starting with `_` or `.`, so it cannot account
for every file in a landing folder.
"""

import posixpath
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tickplay.folders import Folder
from tickplay.operators.shaping import create_empty_df
from tickplay.session import materialize
from tickplay.sources.schemas import INSTANT, LONG, TEXT, build_schema

LISTED_FILE = build_schema(file_path=TEXT, size_bytes=LONG, modified_at=INSTANT)
# A task with more pending folders than this returns them for redistribution across all tasks.
_FOLDERS_PER_TASK = 512


def list_files(spark: SparkSession, root: Folder) -> DataFrame:
    """List a folder tree or single file as `LISTED_FILE` rows, relative to `get_base_folder`."""
    if not root.exists():
        return create_empty_df(spark, LISTED_FILE)
    fs, root_path = resolve_arrow_location(root)
    schema = to_arrow_schema(LISTED_FILE)
    if root.is_file():
        record = _to_file_record(
            fs.get_file_info(root_path), posixpath.basename(root.path)
        )
        return spark.createDataFrame(pa.Table.from_pylist([record], schema))

    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a row per file, plus a row with a null size per folder still to be listed."""
        for start_path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            pending = [start_path]
            while 0 < len(pending) <= _FOLDERS_PER_TASK:
                entries = fs.get_file_info(
                    FileSelector(pending.pop(0), allow_not_found=True)
                )
                pending += [
                    entry.path for entry in entries if entry.type == FileType.Directory
                ]
                files = [entry for entry in entries if entry.is_file]
                rows = [
                    _to_file_record(file, posixpath.relpath(file.path, root_path))
                    for file in files
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_pylist(
                [{"file_path": path} for path in pending], schema
            )

    files_df = create_empty_df(spark, LISTED_FILE)
    folders_df = spark.range(1, numPartitions=1).select(
        F.lit(root_path).alias("file_path")
    )
    while True:
        listing_df = materialize(
            folders_df.mapInArrow(walk_folders, LISTED_FILE), "listing"
        )
        files_df = files_df.union(listing_df.where(F.col("size_bytes").isNotNull()))
        folders_df = listing_df.where(F.col("size_bytes").isNull())
        if folders_df.isEmpty():
            return files_df
        folders_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )


def get_base_folder(spark: SparkSession, root: Folder) -> Folder:
    """Return the base folder of listed paths: `root`, or its parent if `root` is a file."""
    return Folder(spark, root.locate("..")) if root.is_file() else root


def relative_input_path(base: Folder) -> Column:
    """Return a column with each row's source file path, relative to `base`."""
    depth = urlsplit(base.uri()).path.rstrip("/").count("/")
    prefix_pattern = rf"^[^:]+:(//[^/]*)?+(/[^/]+){{{depth}}}/"
    encoded_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def resolve_arrow_location(folder: Folder) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path of an existing folder, resolving Hadoop mounts."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder.resolved_uri()))


def _to_file_record(file_info: FileInfo, path: str) -> dict:
    return {
        "file_path": path,
        "size_bytes": file_info.size,
        "modified_at": file_info.mtime_ns // 1000,
    }
