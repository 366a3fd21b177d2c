"""Versioned tables with atomic commits."""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickplay.folders import DATA_FILES_ONLY_CONF, Folder
from tickplay.operators.shaping import create_empty_df, ensure_parallelism

# Manifests are grouped into folders of this size so that finding the latest avoids a full listing.
_VERSIONS_PER_FOLDER = 1000
# Placeholder partition value for unpartitioned tables.
_WHOLE = ""
# The directory name Spark uses for a null partition value.
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"
# JSON would otherwise truncate timestamps to milliseconds.
_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

PartitionLayout = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class TableVersion:
    """A table manifest, recording each partition's write IDs and the last committed batch ID."""

    number: int = 0
    layout: PartitionLayout = field(default_factory=dict)
    batch: str | None = None
    schema: Mapping | None = None
    part_column: str | None = None
    file_format: str = "parquet"
    is_keyed: bool = False


class VersionedTable:
    """A table with data files under `data/`, tracked by numbered manifests under `versions/`.

    Every write goes to a new folder and becomes visible when the next manifest is renamed into
    place. An interrupted job leaves the table unchanged, a job can read the version it is
    overwriting, and files are never modified or deleted. Only one writer may run at a time.

    If `part_column` is set, the table is partitioned, for example by day, and partitions can be
    read and overwritten individually. `part` derives that column if it is not in the schema.
    """

    is_keyed = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part_column: str | None = None,
        part: Column | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.part_column = part_column
        self.part = F.col(part_column) if part_column and part is None else part
        self.file_format = file_format
        self._known = get_current_version(self.folder)

    def version(self) -> TableVersion:
        """Return the current version, which is version 0 before the first write."""
        cached_path, next_path = (
            _get_manifest_path(self._known.number + offset) for offset in (0, 1)
        )
        if self.folder.exists(next_path) or not self.folder.exists(cached_path):
            self._known = get_current_version(self.folder)
        return self._known

    def existing(self) -> Self:
        """Return this table, or raise if it is missing so a wrong path is not read as empty."""
        if self.version().number == 0:
            raise FileNotFoundError(f"no table has been stored at {self.folder.path}")
        return self

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        parts = df.select(self.part.cast("string")).distinct().collect()
        return {part or _NULL_PART for (part,) in parts}

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read all partitions, or only `parts`. The result is unaffected by later writes."""
        return self._scan(self._layout(parts))

    def replace(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self._commit(self.version(), self._write(self._arranged(df)), batch_id)

    def replace_parts(self, df: DataFrame, parts: Collection[str] = ()) -> None:
        """Overwrite the partitions present in `df`, and drop any others listed in `parts`."""
        current = self.version()
        retained_layout = {
            part: writes for part, writes in current.layout.items() if part not in parts
        }
        self._commit(current, {**retained_layout, **self._write(self._arranged(df))})

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append `df` to the table."""
        self._stack(self.version(), df, batch_id)

    def seed(self, df: DataFrame) -> None:
        """Initialize a new table from `df`, filling missing columns with null.

        Each task writes its own rows, so a large input is not shuffled. Does nothing if the table
        already exists.
        """
        if self.version().number == 0:
            input_df = ensure_parallelism(df, self.part) if self.part_column else df
            empty_df = create_empty_df(self.spark, self.schema)
            self._commit(
                TableVersion(),
                self._write(empty_df.unionByName(input_df, allowMissingColumns=True)),
            )

    def _layout(self, parts: Collection[str] | None) -> PartitionLayout:
        layout = self.version().layout
        return {
            part: writes
            for part, writes in layout.items()
            if parts is None or part in parts
        }

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance into few, evenly sized files: split large partitions, coalesce small ones."""
        if self.part_column is None:
            return df
        return df.withColumn(self.part_column, self.part).hint(
            "rebalance", self.part_column
        )

    def _stack(
        self, current: TableVersion, df: DataFrame, batch_id: str | None
    ) -> None:
        existing = current.layout
        added = self._write(self._arranged(df))
        merged = {
            part: [*existing.get(part, ()), *added.get(part, ())]
            for part in {**existing, **added}
        }
        self._commit(current, merged, batch_id)

    def _write(self, df: DataFrame) -> PartitionLayout:
        """Write `df` to a new folder named after the next version, without committing it."""
        write_id = f"v-{self.version().number + 1}-{uuid.uuid4().hex}"
        write_dir = f"data/write={write_id}"
        partition_cols = [self.part_column] if self.part_column else []
        if partition_cols and self.part_column not in df.columns:
            df = df.withColumn(self.part_column, self.part)
        writer = df.select(
            *dict.fromkeys([*self.schema.names, *partition_cols])
        ).write.partitionBy(partition_cols)
        writer.save(
            f"{self.folder.path}/{write_dir}",
            self.file_format,
            **_OPTIONS,
            **DATA_FILES_ONLY_CONF,
        )
        if not partition_cols:
            return {_WHOLE: [write_id]}
        partition_dirs = self.folder.glob(f"{write_dir}/{self.part_column}=*")
        return {name.rpartition("=")[2]: [write_id] for name in partition_dirs}

    def _commit(
        self,
        current: TableVersion,
        layout: PartitionLayout,
        batch_id: str | None = None,
    ) -> None:
        metadata = (
            self.schema.jsonValue(),
            self.part_column,
            self.file_format,
            self.is_keyed,
        )
        version = TableVersion(
            current.number + 1, layout, batch_id or current.batch, *metadata
        )
        with self.folder.staging() as staging:
            self.folder.write_text(staging, json.dumps(asdict(version)))
            self.folder.move_new(staging, _get_manifest_path(version.number))
        self._known = version

    def _scan(self, layout: PartitionLayout) -> DataFrame:
        paths = [
            f"{self.folder.path}/{name}"
            for name in _get_data_paths(layout, self.part_column)
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.folder.path}/data"
        )
        return reader.load(paths, self.file_format, **_OPTIONS).select(
            self.schema.names
        )


def read_versioned_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the table at `path`, using the schema in its manifest."""
    version = get_current_version(Folder(spark, path))
    if version.schema is None:
        raise FileNotFoundError(f"no table has been stored at {path}")
    if version.is_keyed and any(len(writes) > 1 for writes in version.layout.values()):
        raise ValueError(
            f"{path} has open parts: open it as its job does, or settle it"
        )
    schema = StructType.fromJson(version.schema)
    table = VersionedTable(
        spark, path, schema, version.part_column, None, version.file_format
    )
    return table.read()


def list_unreferenced_paths(spark: SparkSession, path: str) -> list[str]:
    """List the manifests and data folders left by earlier versions and abandoned writes.

    They are safe to delete once all current readers have finished. Writes that could still be
    committed are never included.
    """
    folder = Folder(spark, path)
    version = get_current_version(folder)
    current_manifest = _get_manifest_path(version.number)
    old_manifests = [
        name for name in folder.glob("versions/*/*.json") if name < current_manifest
    ]
    referenced_dirs = set(_get_data_paths(version.layout, version.part_column))
    partition_glob = f"/{version.part_column}=*" if version.part_column else ""
    data_dirs = folder.glob(f"data/write=*{partition_glob}")
    candidate_dirs = [
        name for name in data_dirs if get_write_version(name) <= version.number
    ]
    return [
        f"{folder.path}/{name}"
        for name in old_manifests + candidate_dirs
        if name not in referenced_dirs
    ]


def get_current_version(folder: Folder) -> TableVersion:
    """Return the latest version of the table in `folder`, or version 0 if there is none."""
    for manifest_dir in reversed(folder.glob("versions/*")):
        if manifest_path := folder.last_match(f"{manifest_dir}/*.json"):
            return TableVersion(**json.loads(folder.read_text(manifest_path)))
    return TableVersion()


def get_write_version(write_id: str) -> int:
    """Parse the target version number from a write ID or its relative data path."""
    return int(write_id.split("-")[1])


def _get_data_paths(layout: PartitionLayout, part_column: str | None) -> list[str]:
    return [
        f"data/write={write_id}" + (f"/{part_column}={part}" if part_column else "")
        for part, writes in layout.items()
        for write_id in writes
    ]


def _get_manifest_path(version_number: int) -> str:
    return f"versions/{version_number // _VERSIONS_PER_FOLDER:09d}/{version_number:012d}.json"
