"""Stratified sharding that preserves the corpus's source proportions in every shard.

Rows are shuffled with a seed and ranked within each source. Sorting all rows by fractional rank,
(rank + 1/2) / source row count, interleaves the sources evenly, so any contiguous range matches
the overall mix. This holds for each shard and for every training batch read from it. Only
built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickplay.llm.columns import pack_rows, unpack_rows
from tickplay.llm.ordering import (
    add_shuffled_offsets,
    seeded_hash,
    get_slice_count,
    slice_offsets,
)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    tie_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Add a zero-based `shard` and `slot` (position in the shard). The result is sorted by both.

    Shard sizes differ by at most one row, and each source's count per shard is within about two
    rows of an even split. A null source is treated as a separate source. Every row gets a unique
    slot: ties on duplicate or null IDs are broken by `tie_columns`. Text is passed through
    unchanged, so null, empty and long values need no special handling.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = pack_rows(
        docs,
        source=F.struct(source_column),
        draw=seeded_hash(seed, F.col(id_column)),
        tie=F.xxhash64(id_column, *tie_columns),
    )
    num_slices = get_slice_count(docs.sparkSession)
    ranked = add_shuffled_offsets(packed, "source", F.lit(1), "tie").select(
        "row", "source", ((F.col("before") + 0.5) / F.col("total")).alias("fraction")
    )
    sliced = ranked.withColumn("slice", F.floor(F.col("fraction") * num_slices))
    slice_window = Window.partitionBy("slice").orderBy("fraction", "source")
    assigned = (
        sliced.repartitionByRange("slice")
        .withColumn("within", F.row_number().over(slice_window) - 1)
        # Safe to broadcast: the offsets have one row per slice, regardless of input size.
        .join(F.broadcast(slice_offsets(sliced, F.lit(1))), "slice")
        .withColumn("position", F.col("before") + F.col("within"))
        .withColumn("shard", F.expr(f"int(position * {num_shards} div total)"))
    )
    shard_start = F.expr(f"(shard * total + {num_shards - 1}) div {num_shards}")
    return unpack_rows(assigned, "shard", slot=F.col("position") - shard_start)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory without an additional shuffle.

    Each shard is a `shard=N` partition. Reading its files in name order yields rows in slot order.
    """
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
