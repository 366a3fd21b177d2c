"""Append-only Parquet tables that deduplicate records on write."""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickplay.folders import DATA_FILES_ONLY_CONF, Folder
from tickplay.functions.times import DAY_MS, HOUR_MS, period_index, to_utc_date
from tickplay.operators.shaping import cached, create_empty_df

# Partition directory levels, which a plain Parquet reader exposes as columns.
PARTITION_COLUMNS = ("day", "hour", "span")

_EPOCH = date(1970, 1, 1)
_WHOLE_DAY_PARTITION = "all"
_ROWS_PER_FILE = 2_000_000


class _TimeSpan(NamedTuple):
    """The min and max timestamp (epoch milliseconds) and row count of a batch in one period."""

    first: int
    last: int
    rows: int


class AppendOnlyTable:
    """A plain Parquet table that appends only records it does not already contain.

    Each batch adds a partition `day=DAY/hour=HOUR/span=FIRST_LAST_ID` for every UTC hour in its
    data. Only the first batch, usually a backfill, writes daily `hour=all` partitions instead,
    provided that every day is low-volume.

    Duplicate records have the same `keys` and the same non-null `time`. A batch therefore lists
    only its own hours and reads only partitions with an overlapping span, regardless of how late
    it arrives or how large the table is. The stored rows are the only state, so retrying a partial
    write adds just the missing records.

    Only one writer may run at a time. New partitions are prepared in `staging`, which is relative
    to the table path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        time: str,
        split_by: Sequence[str] = (),
        staging: str = ".",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.time = time
        self.split_by = list(split_by)
        self._splits = "".join(f"{name}=*/" for name in split_by)
        self._staging = staging

    def read(self) -> DataFrame:
        """Return all records."""
        return self._scan([""] if self.folder.exists() else [])

    def around(self, df: DataFrame, margin: timedelta) -> DataFrame:
        """Return a superset of the records within `margin` of any timestamp in `df`."""
        margin_ms = -(-margin // timedelta(milliseconds=1))
        return self._within(
            (first - margin_ms, last + margin_ms) for first, last, _ in self._spans(df)
        )

    def between(self, first_ms: int, last_ms: int) -> DataFrame:
        """Return exactly the records in an inclusive epoch millisecond range of any length."""
        dates = (
            path.rpartition("=")[2] for path in self.folder.glob(f"{self._splits}day=*")
        )
        day_starts = {
            (date.fromisoformat(date_str) - _EPOCH).days * DAY_MS for date_str in dates
        }
        stored_df = self._within(
            (max(first_ms, day), min(last_ms, day + DAY_MS - 1)) for day in day_starts
        )
        return stored_df.filter(F.unix_millis(self.time).between(first_ms, last_ms))

    def add(self, df: DataFrame, has_copies: bool = True) -> None:
        """Append the records not already in the table, deduplicating `df` if `has_copies`."""
        with cached(df.select(self.schema.names)) as batch_df:
            spans = self._spans(batch_df)
            self._append(self._unseen(batch_df, spans, has_copies), spans)

    @contextmanager
    def admitting(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the records not already in the table, and append them on successful exit.

        If the block raises, the same records are yielded again on retry.
        """
        spans = self._spans(df)
        with cached(self._unseen(df, spans)) as new_df:
            yield new_df
            self._append(new_df.select(self.schema.names), spans)

    def _spans(self, df: DataFrame) -> list[_TimeSpan]:
        epoch_ms = F.unix_millis(self.time)
        by_hour = df.groupBy(period_index(self.time, HOUR_MS))
        hourly_stats = by_hour.agg(
            F.min(epoch_ms), F.max(epoch_ms), F.count("*")
        ).collect()
        if any(hour is None for hour, *_ in hourly_stats):
            raise ValueError(f"a record for {self.folder.path} has no {self.time}")
        return [_TimeSpan(*span) for _, *span in hourly_stats]

    def _within(self, time_ranges: Iterable[tuple[int, int]]) -> DataFrame:
        """Read all partitions whose span overlaps any of `time_ranges`."""
        ranges_by_partition = defaultdict(set)
        for first, last in time_ranges if self.folder.exists() else ():
            for hour in range(first // HOUR_MS, last // HOUR_MS + 1):
                for hour_value in (hour % 24, _WHOLE_DAY_PARTITION):
                    ranges_by_partition[hour // 24, hour_value].add((first, last))
        paths = []
        for (day, hour), ranges in ranges_by_partition.items():
            partition_glob = f"{self._splits}day={_EPOCH + timedelta(day)}/hour={hour}"
            for path in self.folder.glob(f"{partition_glob}/span=*"):
                start, end, _ = path.rpartition("=")[2].split("_")
                if any(
                    first <= int(end) and int(start) <= last for first, last in ranges
                ):
                    paths.append(path)
        return self._scan(paths)

    def _unseen(
        self, df: DataFrame, spans: list[_TimeSpan], has_copies: bool = True
    ) -> DataFrame:
        stored_keys_df = self._within((first, last) for first, last, _ in spans).select(
            self.keys
        )
        # Semi-join on the batch keys first to avoid shuffling the stored side for small batches.
        duplicate_keys_df = stored_keys_df.join(
            df.select(self.keys).distinct(), self.keys, "left_semi"
        )
        return (df.distinct() if has_copies else df).join(
            duplicate_keys_df, self.keys, "left_anti"
        )

    def _append(self, df: DataFrame, spans: list[_TimeSpan]) -> None:
        """Write to a staging directory, then move the new partitions into the table.

        Spark's append mode would also commit the completed tasks of an earlier, killed write.
        """
        if not spans:
            return
        period_ms, hour = HOUR_MS, F.pmod(period_index(self.time, HOUR_MS), F.lit(24))
        daily_spans = list(_merge_spans_by_day(spans))
        if (
            not self.folder.exists()
            and max(day.rows for day in daily_spans) <= _ROWS_PER_FILE
        ):
            period_ms, hour, spans = DAY_MS, F.lit(_WHOLE_DAY_PARTITION), daily_spans
        period = period_index(self.time, period_ms)
        write_id = uuid.uuid4().hex
        spans_json = json.dumps(
            {
                first // period_ms: f"{first}_{last}_{write_id}"
                for first, last, _ in spans
            }
        )
        span_name = F.from_json(F.lit(spans_json), "map<string, string>")[
            period.cast("string")
        ]
        partition_cols = dict(
            zip(PARTITION_COLUMNS, [to_utc_date(self.time), hour, span_name])
        )
        file_counts = [-(-span.rows // _ROWS_PER_FILE) for span in spans]
        parallelism = self.spark.sparkContext.defaultParallelism
        num_tasks = min(
            sum(file_counts),
            parallelism + sum(span.rows for span in spans) // _ROWS_PER_FILE,
        )
        repartitioned_df = df.repartition(
            num_tasks, period, F.pmod(F.xxhash64(*self.keys), F.lit(max(file_counts)))
        )
        writer = repartitioned_df.withColumns(partition_cols).write.partitionBy(
            *self.split_by, *partition_cols
        )
        with self.folder.staging(self._staging) as staging:
            writer.options(**DATA_FILES_ONLY_CONF).parquet(self.folder.locate(staging))
            self.folder.graft(staging)

    def _scan(self, relative_paths: Sequence[str]) -> DataFrame:
        if not relative_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        paths = [f"{self.folder.path}/{path}" for path in relative_paths]
        return reader.parquet(*paths).select(self.schema.names)


def _merge_spans_by_day(spans: list[_TimeSpan]) -> Iterator[_TimeSpan]:
    for _, hourly_spans in groupby(
        sorted(spans), key=lambda span: span.first // DAY_MS
    ):
        starts, ends, row_counts = zip(*hourly_spans)
        yield _TimeSpan(starts[0], ends[-1], sum(row_counts))
