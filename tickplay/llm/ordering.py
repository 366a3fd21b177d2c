"""Seeded ordering and skew-resistant running totals over groups of any size.

Each group's sort key range is split into slices. Slices are sorted independently and offset by a
prefix sum of the slice totals, so even a heavily skewed group is distributed across all tasks.
Results do not depend on the number of slices.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of slices needed to spread a group evenly across shuffle partitions."""
    return 4 * get_shuffle_partitions(spark)


def seeded_hash(seed: int, key: Column) -> Column:
    """Return a pseudorandom number in [0, 2**63) that depends only on `seed` and `key`."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), key), 1)


def slice_offsets(df: DataFrame, weight: Column, *group_columns: str) -> DataFrame:
    """Return the cumulative weight `before` each `slice` of a group, and the group's `total`."""
    group_window = Window.partitionBy(*group_columns)
    slice_totals_df = df.groupBy(*group_columns, "slice").agg(
        F.sum(weight).alias("weight")
    )
    return slice_totals_df.select(
        *group_columns,
        "slice",
        (F.sum("weight").over(group_window.orderBy("slice")) - F.col("weight")).alias(
            "before"
        ),
        F.sum("weight").over(group_window).alias("total"),
    )


def add_shuffled_offsets(
    df: DataFrame, group_column: str, weight: Column, *tiebreakers: str
) -> DataFrame:
    """Add the cumulative weight `before` each row in `draw` order, and its group's `total`.

    `group_column` must not contain nulls.
    """
    slice_width = 2**63 // get_slice_count(df.sparkSession) + 1
    sliced_df = df.withColumn("slice", F.expr(f"draw div {slice_width}"))
    slice_window = Window.partitionBy(group_column, "slice").orderBy(
        "draw", *tiebreakers
    )
    running_total = F.sum(weight).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_df.join(
            slice_offsets(sliced_df, weight, group_column), [group_column, "slice"]
        )
        .withColumn("before", F.col("before") + running_total - weight)
        .drop("slice")
    )
