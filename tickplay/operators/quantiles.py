"""Exact quantiles and ranks without a single-partition sort."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickplay.functions.numbers import floor_div
from tickplay.operators.joins import join_null_safe

_BINS_PER_DOUBLING = 16
_BINS_PER_PASS = 4096
_RANGES_PER_CORE = 4
_ROWS_PER_RANGE = 5_000_000
_MAX_RANGES = 20_000


def quantile_rank(count: Column, percent: int) -> Column:
    """Return the 1-based ascending rank of the `percent` quantile among `count` values."""
    return floor_div(count * percent + 99, 100)


def exact_quantile(df: DataFrame, column: str, percent: int) -> float | None:
    """Return the ceil(percent * n / 100)-th smallest of the n non-null, non-NaN doubles.

    Each pass builds a histogram with a fixed number of bins and narrows the search to the bin
    containing the target rank, until that bin holds a single value. Two passes are typical and
    six suffice for any doubles. Each pass scans one column and shuffles only bin counts.
    """
    if not 0 < percent <= 100:
        raise ValueError(
            f"percent must lie above 0 and at most at 100, not at {percent}"
        )
    value = F.col(column)
    valid_df = df.select(value).filter(value.isNotNull() & ~F.isnan(value))
    bins = _compute_histogram(
        valid_df, value, F.signum(value), F.log2(F.abs(value)) * _BINS_PER_DOUBLING
    )
    if not bins:
        return None
    target_rank = (sum(count for _, _, count in bins) * percent + 99) // 100
    while True:
        for low, high, count in bins:
            if target_rank <= count:
                break
            target_rank -= count
        if low == high or target_rank == 1:
            return low
        if target_rank == count:
            return high
        bin_df = valid_df.filter(value.between(low, high))
        bins = _compute_histogram(
            bin_df, value, (value - low) / (high - low) * _BINS_PER_PASS
        )


def compute_range_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return ascending boundaries that split finite doubles into ranges that sort quickly."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(
        max(_RANGES_PER_CORE * num_cores, df.count() // _ROWS_PER_RANGE), _MAX_RANGES
    )
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return sorted(set(df.approxQuantile(column, probabilities, 0.25 / num_ranges))) or [
        0.0
    ]


def with_range_id(df: DataFrame, column: str, boundaries: Sequence[float]) -> DataFrame:
    """Add `_range`, a bucket ID that increases with `column`. Each boundary gets its own range."""
    splits = {-math.inf, math.inf}
    for boundary in boundaries:
        splits |= {boundary or -0.0, math.nextafter(boundary, math.inf)}
    bucketizer = Bucketizer(splits=sorted(splits), inputCol=column, outputCol="_range")
    return bucketizer.transform(df).withColumn("_range", F.col("_range").cast("int"))


def with_ranks(
    df: DataFrame, column: str, group_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Rank rows by descending `column`, both globally and within `group_col`.

    Adds `rank`, `group_rank`, `smaller` (the number of rows with a smaller value) and `total`.
    Rows are ranked within value ranges, then offset by the sizes of the other ranges. A frequent
    value is one of the `boundaries`; its rows all tie, so they are salted to avoid skew.
    """
    is_boundary = F.col(column).isin(list(boundaries))
    salt = F.when(
        is_boundary, F.pmod(F.xxhash64(*df.columns), F.lit(len(boundaries) + 16))
    ).otherwise(0)
    bucketed = with_range_id(df, column, boundaries).withColumn("_salt", salt)

    def count_rows_above(*keys: str) -> Column:
        higher_ranges = Window.partitionBy(*keys).orderBy("_range")
        higher_ranges = higher_ranges.rangeBetween(1, Window.unboundedFollowing)
        return F.coalesce(F.sum("_size").over(higher_ranges), F.lit(0))

    sizes = bucketed.groupBy("_range", group_col).agg(F.count("*").alias("_size"))
    group_offsets = sizes.select(
        "_range", group_col, count_rows_above(group_col).alias("_above_in_group")
    )
    global_offsets = sizes.groupBy("_range").agg(F.sum("_size").alias("_size"))
    global_offsets = global_offsets.withColumns(
        {
            "_above": count_rows_above(),
            "total": F.sum("_size").over(Window.partitionBy()),
        }
    )

    range_window = Window.partitionBy("_range", "_salt")
    group_window = Window.partitionBy("_range", "_salt", group_col)
    local_ranks = bucketed.withColumns(
        {
            "_from_bottom": F.rank().over(range_window.orderBy(column)),
            "_from_top": F.rank().over(range_window.orderBy(F.desc(column))),
            "_in_group": F.rank().over(group_window.orderBy(F.desc(column))),
        }
    )
    # `global_offsets` is safe to broadcast: one row per range, at most twice _MAX_RANGES.
    joined = join_null_safe(local_ranks, group_offsets, ["_range", group_col]).join(
        F.broadcast(global_offsets), "_range"
    )
    rows_below = F.col("total") - F.col("_above") - F.col("_size")
    return joined.select(
        *df.columns,
        (F.col("_above") + F.col("_from_top")).alias("rank"),
        (F.col("_above_in_group") + F.col("_in_group")).alias("group_rank"),
        (rows_below + F.col("_from_bottom") - 1).alias("smaller"),
        "total",
    )


def _compute_histogram(
    df: DataFrame, value: Column, *bin_exprs: Column
) -> list[tuple[float, float, int]]:
    """Return the minimum, maximum and count of each bin, in ascending order."""
    bins = df.groupBy(*(F.rint(expr) for expr in bin_exprs))
    return sorted(
        row[-3:] for row in bins.agg(F.min(value), F.max(value), F.count("*")).collect()
    )
