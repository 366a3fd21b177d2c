"""Single-file JSON Lines snapshots that the front end fetches by name.

Each file is written by one task, so use snapshots for aggregates such as one row per market.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickplay.folders import Folder


def publish_snapshots(df: DataFrame, folder: str, names: Sequence[str]) -> None:
    """Overwrite each NAME.json with the rows whose `snapshot` is NAME, omitting null fields.

    All files are staged first and then renamed into place one by one, so readers never see a
    partial file. A snapshot with no rows is published as an empty file.
    """
    payload = F.struct(*(name for name in df.columns if name != "snapshot"))
    lines_df = df.select(
        "snapshot", F.to_json(payload, {"ignoreNullFields": "true"}).alias("line")
    )
    writer = lines_df.repartition("snapshot").write.partitionBy("snapshot")
    output_folder = Folder(df.sparkSession, folder)
    with output_folder.staging() as staging:
        writer.option("maxRecordsPerFile", 0).text(
            f"{output_folder.path}/{staging}", compression="none"
        )
        for name in names:
            staged_path = output_folder.last_match(f"{staging}/snapshot={name}/part-*")
            if staged_path is None:
                staged_path = f"{staging}/empty"
                output_folder.write_text(staged_path, "")
            output_folder.move_over(staged_path, f"{name}.json")


def publish_snapshot(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite NAME.json with `df`, omitting null fields."""
    publish_snapshots(df.withColumn("snapshot", F.lit(name)), folder, [name])


def read_snapshots(
    spark: SparkSession, folder: str, names: Sequence[str], schema: StructType
) -> DataFrame:
    """Read published snapshots with the given schema."""
    paths = [f"{folder}/{name}.json" for name in names]
    return spark.read.schema(schema).json(paths, mode="FAILFAST")
