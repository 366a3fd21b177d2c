"""Batch and streaming readers for Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickplay.sources import schemas

# Schemas of the tables in a data directory. NAME.parquet may be a single file or a directory.
TABLE_SCHEMAS = {
    "game_plays": schemas.LANDED_PLAY_SCHEMA,
    "play_posts": schemas.POST_SCHEMA,
    "landing_files": schemas.LANDING_FILE_SCHEMA,
    "ticker_feed": schemas.FRAME_SCHEMA,
    "tick_messages": schemas.MESSAGE_SCHEMA,
    "tick_store": schemas.TICK_SCHEMA,
    "market_feed": schemas.FETCH_SCHEMA,
    "market_codes": schemas.MARKET_SCHEMA,
}
_DEFAULT_MAX_FILES_PER_TRIGGER = 10_000


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS` from `data_dir`."""
    return read_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables listed in `TABLE_SCHEMAS` from `data_dir`."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all Parquet files under `path` with an explicit schema."""
    return lowercase_columns(
        spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream each Parquet file under `path` once, oldest first, up to `max_files` per micro-batch.

    The default limit only serves to split a large backlog into checkpointed micro-batches.
    """
    return lowercase_columns(
        _build_file_stream_reader(spark, max_files).schema(schema).parquet(path)
    )


def stream_binary_files(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream one row per file under `path`, in any format. Content is only read if selected."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = _build_file_stream_reader(spark, max_files).option(
        "ignoreMissingFiles", True
    )
    return reader.load(path, "binaryFile", schema)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, as the analyses expect."""
    return df.toDF(*(name.lower() for name in df.columns))


def _build_file_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=max_files or _DEFAULT_MAX_FILES_PER_TRIGGER,
        # By default Spark silently ignores a file that arrives over a week after it was written.
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )
