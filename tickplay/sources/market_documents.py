"""Reader for saved responses from the market list service, one response per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_market_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` as a market feed, using modification time as `fetched_at`."""
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "fetch_id"
        ),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
