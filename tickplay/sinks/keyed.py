"""Tables with one row per key that support incremental upserts."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickplay.sinks.versioned import VersionedTable, get_write_version

# Compact a partition once it has been idle for this many versions or has this many writes.
QUIET_VERSIONS = 3
MOST_WRITES = 32


class KeyedTable(VersionedTable):
    """A versioned table that merges rows with the same key into a single row.

    `combine` reduces its input to one row per key and must be commutative and associative, such
    as selecting the latest record or summing counts. All rows for a key must belong to the same
    partition, such as an hour or a hash bucket. Files are sorted by `order`.

    `merge` is copy-on-write: it rewrites the affected partitions, so each key is stored once.
    `upsert` is merge-on-read, for partitions too large to rewrite every time: it writes only the
    batch, and readers combine the rows until the partition is compacted.
    """

    is_keyed = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        part_column: str | None = None,
        part: Column | None = None,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, part_column, part)
        self.combine = combine
        self.order = order

    def read(
        self,
        parts: Collection[str] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current row for each key, optionally limited to the given partitions.

        `key_filter` is applied before rows are combined. Only uncompacted partitions are shuffled.
        """
        layout = self._layout(parts)
        compacted = {
            part: writes for part, writes in layout.items() if len(writes) == 1
        }
        uncompacted = {
            part: writes for part, writes in layout.items() if len(writes) > 1
        }
        df = key_filter(self._scan(compacted))
        return (
            df.unionByName(self.combine(key_filter(self._scan(uncompacted))))
            if uncompacted
            else df
        )

    def merge(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        parts: Collection[str] | None = None,
    ) -> None:
        """Merge `df` by rewriting the affected partitions, unless `batch_id` was committed last.

        If all partitions in `df` are known, pass them as `parts` to avoid an extra scan.
        """
        current = self.version()
        if batch_id is None or batch_id != current.batch:
            if parts is None and self.part_column and current.layout:
                parts = self.parts_of(df)
            old_layout = self._layout(parts)
            union_df = self._scan(old_layout).unionByName(df.select(self.schema.names))
            new_layout = self._write(self._arranged(self.combine(union_df)))
            if (
                unread_parts := (new_layout.keys() & current.layout.keys())
                - old_layout.keys()
            ):
                raise ValueError(
                    f"the rows also fall in the parts {sorted(unread_parts)}"
                )
            self._commit(current, {**current.layout, **new_layout}, batch_id)

    def upsert(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append `df` unless `batch_id` was committed last, then compact partitions as needed."""
        current = self.version()
        if batch_id is None or batch_id != current.batch:
            self._stack(current, self.combine(df.select(self.schema.names)), batch_id)
        idle_cutoff = self.version().number - QUIET_VERSIONS
        self.settle(
            lambda writes: get_write_version(writes[-1]) <= idle_cutoff
            or len(writes) >= MOST_WRITES
        )

    def settle(
        self, should_compact: Callable[[Sequence[str]], bool] = lambda writes: True
    ) -> None:
        """Compact partitions with multiple writes to one row per key, if `should_compact` holds."""
        layout = self.version().layout
        to_compact = {
            part
            for part, writes in layout.items()
            if len(writes) > 1 and should_compact(writes)
        }
        if to_compact:
            self.replace_parts(self.read(to_compact), to_compact)

    def _arranged(self, df: DataFrame) -> DataFrame:
        rebalanced_df = super()._arranged(df)
        if self.part_column is None:
            return rebalanced_df
        return rebalanced_df.sortWithinPartitions(self.part_column, *self.order)
