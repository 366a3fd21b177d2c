"""Select the first, last or top N rows per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the row with the smallest `order_by` for each key; nulls sort first."""
    return _select_one_per_key(df, keys, order_by, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the row with the largest `order_by` for each key; nulls sort first."""
    return _select_one_per_key(df, keys, order_by, F.max_by)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position` column.

    Spark applies the limit in each task before the shuffle (for `n` up to 1,000), so a large
    group is never shuffled in full to one task.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    selected = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_chosen")
    )
    return selected.select(*keys, "_chosen.*").select(df.columns)
