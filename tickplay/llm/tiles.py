"""Distributes the pairwise comparisons within each cell across tasks as tiles of bounded size.

A small cell is a single tile. An oversized cell is split into blocks, with one tile per pair of
blocks, so each pair of rows is compared exactly once and no task processes the whole cell.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickplay.llm.salting import salted_join
from tickplay.llm.texts import run_offsets, run_sums
from tickplay.session import materialize

_TILE_KEY = ["low_block", "high_block"]


class TileBatch(NamedTuple):
    """A batch of complete tiles, each comparing `rows[start:middle]` with `rows[middle:stop]`.

    If `is_diagonal` is set, the tile's rows are compared with each other and `middle == stop`.
    """

    rows: pa.RecordBatch
    start: np.ndarray
    middle: np.ndarray
    stop: np.ndarray
    is_diagonal: np.ndarray


def partition_into_tiles(
    df: DataFrame, cell_keys: Sequence[str], block_rows: int
) -> DataFrame:
    """Partition and sort rows by tile for `read_tiles`. Requires `node` and integer `cell_keys`.

    If `df` has a `clique` column, rows in the same clique need not be compared. The largest clique
    in an oversized cell is then assigned dedicated blocks, which are not paired with each other.
    """
    hot_cells = materialize(
        _cell_sizes(df, cell_keys).filter(F.col("rows") > block_rows), "cells"
    )
    joined = salted_join(df, hot_cells, cell_keys, hot_cells)
    in_main_clique = (
        F.expr("clique = main_clique") if "clique" in df.columns else F.lit(False)
    )
    n_other_blocks = F.coalesce(
        F.ceil((F.col("rows") - F.col("settled")) / block_rows), F.lit(1)
    )
    n_clique_blocks = F.coalesce(F.ceil(F.col("settled") / block_rows), F.lit(0))
    node_hash = F.xxhash64("node")
    blocks = joined.select(
        *df.columns,
        F.when(in_main_clique, n_other_blocks + F.pmod(node_hash, n_clique_blocks))
        .otherwise(F.pmod(node_hash, n_other_blocks))
        .alias("block"),
        (n_other_blocks + F.when(in_main_clique, 0).otherwise(n_clique_blocks)).alias(
            "partners"
        ),
    )
    paired_blocks = F.when(
        F.col("partners") > 0, F.sequence(F.lit(0), F.col("partners") - 1)
    )
    tiled = blocks.withColumn("partner", F.explode(paired_blocks)).select(
        *df.columns,
        F.least("block", "partner").cast("int").alias("low_block"),
        F.greatest("block", "partner").cast("int").alias("high_block"),
        (F.col("block") > F.col("partner")).alias("is_high"),
    )
    return tiled.repartition(*cell_keys, *_TILE_KEY).sortWithinPartitions(
        *cell_keys, *_TILE_KEY, "is_high"
    )


def read_tiles(
    batches: Iterator[pa.RecordBatch], cell_keys: Sequence[str], min_rows: int = 1
) -> Iterator[TileBatch]:
    """Yield complete tiles from one partition of the `partition_into_tiles` output.

    Each `TileBatch` holds roughly `min_rows` rows or one input batch, whichever is larger.
    """
    for batch in rebatch_by_group(batches, [*cell_keys, *_TILE_KEY], min_rows):
        offsets = _group_offsets(batch, [*cell_keys, *_TILE_KEY])
        start, stop = offsets[:-1], offsets[1:]
        n_high_rows = run_sums(batch["is_high"].to_numpy(zero_copy_only=False), offsets)
        is_diagonal = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
        yield TileBatch(batch, start, stop - n_high_rows, stop, is_diagonal[start])


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by integer `keys` so that no group spans two batches."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            combined = pa.concat_batches(pending)
            last_group_start = _group_offsets(combined, keys)[-2]
            pending = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    if pending:
        yield pa.concat_batches(pending)


def _group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_offsets(*(batch[key].to_numpy() for key in keys))


def _cell_sizes(df: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    """Count the rows in each cell (`rows`) and in its largest clique, `main_clique` (`settled`)."""
    if "clique" not in df.columns:
        return df.groupBy(*cell_keys).agg(
            F.count("*").alias("rows"), F.lit(0).alias("settled")
        )
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    )
    return (
        df.groupBy(*cell_keys, "clique")
        .count()
        .groupBy(*cell_keys)
        .agg(
            F.sum("count").alias("rows"),
            F.coalesce(largest_clique["count"], F.lit(0)).alias("settled"),
            largest_clique["clique"].alias("main_clique"),
        )
    )
