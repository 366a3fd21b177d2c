"""Spark session defaults and shared scratch storage for jobs."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickplay.folders import Folder

DEFAULT_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has the statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams rerun the same plans every micro-batch, and they overflow the default cache of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, every new stream would recompile all its plans.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_AUTO_BUCKETED_SCAN_KEY = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
# Keep row groups small, since tasks buffer a whole row group in memory to read or write it.
_BUCKET_WRITE_OPTIONS = {"parquet.block.size": 8 << 20}
_scratch_namespace = ContextVar("scratch", default="tickplay")


def build_session(
    name: str = "tickplay",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults. Resource sizing is up to the submitter."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SPARK_CONFIG, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if _LISTING_PARALLELISM_KEY not in (config or {}):
        # By default, Spark launches one listing task per input path, up to 10,000.
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, max(spark.sparkContext.defaultParallelism, 8)
        )
    return spark


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{_scratch_namespace.get()}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place this context's scratch folders under a temporary directory that is deleted on exit.

    DataFrames read from those folders cannot be used after the context exits.
    """
    with Folder(spark, _get_checkpoint_root(spark)).staging() as namespace:
        token = _scratch_namespace.set(namespace)
        try:
            yield
        finally:
            _scratch_namespace.reset(token)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each query in this context finishes, to avoid filling the disk."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true")


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Within this context, send each Arrow batch to Python as soon as it reaches `max_bytes`.

    Executors hold several off-heap copies of each task's batch and cannot spill them.
    """
    return _override_conf(spark, _BATCH_BYTES, str(max_bytes))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing `rows` to shared scratch storage and reading them back.

    The copy survives executor loss, and its file sizes tell Spark whether it is small enough
    to broadcast.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def bucketed(
    rows: DataFrame, purpose: str, buckets: int, key: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield a bucketed scratch copy of `rows` on which `repartition(buckets, *key)` is a no-op.

    The data is shuffled once, on write. Spark stores bucketing metadata in the catalog, so the
    copy is registered as an external table until the context exits.
    """
    spark = rows.sparkSession
    table_name = f"tickplay_{uuid.uuid4().hex}"
    # A task writes one file per bucket it has rows for, so assign exactly one bucket to each task.
    bucket_id = F.pmod(F.hash(*key), F.lit(buckets))
    writer = rows.repartitionById(buckets, bucket_id).write.bucketBy(buckets, *key)
    try:
        with eager_shuffle_cleanup(spark):
            writer.saveAsTable(
                table_name,
                "parquet",
                path=scratch_folder(spark, purpose),
                **_BUCKET_WRITE_OPTIONS,
            )
        # Force bucketed scans. Otherwise Spark uses them only for joins and aggregations, even
        # when it has already eliminated a repartition because the table is bucketed.
        with _override_conf(spark, _AUTO_BUCKETED_SCAN_KEY, "false"):
            # Drop the table qualifier, since a union ignores bucketing on qualified columns.
            yield spark.table(table_name).toDF(*rows.columns)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickplay-"))
    return sc.getCheckpointDir()
