"""Skew-resistant window functions for keys with too many rows for one task.

Each operator splits a key's ordered rows into consecutive slices, processes the slices in
parallel, and passes only a few rows per slice to a per-key window. Slices are identified by an
expression that is non-decreasing in the sort order, such as the minute of a timestamp.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickplay.functions.numbers import floor_div
from tickplay.operators.bursts import with_salt
from tickplay.operators.joins import join_null_safe
from tickplay.operators.picking import SortOrder

_STEPS_PER_SLICE = 1440
_MIN_SPAN = 5
# Below this weight, even the largest amount is lost to double rounding when added to the smallest.
_NEGLIGIBLE_WEIGHT = 1e-60


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    slice_by: Column,
    columns: Sequence[str],
    depth: int = 1,
    keep: Column | None = None,
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's preceding row (null for the first row).

    A larger `depth` adds `previous_2` and so on. Lags are computed within each slice; only rows at
    slice boundaries are regrouped by key to resolve theirs. `keep` is an optional filter on the
    result, which drops most non-matching rows before that second shuffle.
    """
    keep = F.lit(True) if keep is None else keep
    lag_names = ["previous", *(f"previous_{offset}" for offset in range(2, depth + 1))]
    lags = {
        name: F.lag(F.struct(*columns), offset)
        for offset, name in enumerate(lag_names, 1)
    }

    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    local_lags = {name: lag.over(slice_window) for name, lag in lags.items()}
    lagged = df.withColumn("_slice", slice_by).withColumns(
        {**local_lags, "_ahead": F.lead("_slice", depth).over(slice_window)}
    )
    is_boundary = F.col(lag_names[-1]).isNull() | F.col("_ahead").isNull()

    # A key's boundary rows share one null window partition; other rows stay partitioned by slice.
    boundary_window = Window.partitionBy(
        *keys, F.when(~is_boundary, F.col("_slice"))
    ).orderBy(*order_by)
    resolved_lags = [
        F.coalesce(name, lag.over(boundary_window)).alias(name)
        for name, lag in lags.items()
    ]
    return (
        lagged.filter(is_boundary | keep)
        .select(*df.columns, *resolved_lags)
        .filter(keep)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    slice_by: Column,
    amount: Column,
) -> DataFrame:
    """Add `running`, the inclusive cumulative sum of `amount` per key, and the key's `total`."""
    sliced = df.withColumn("_slice", slice_by)
    slice_sums = sliced.groupBy(*keys, "_slice").agg(F.sum(amount).alias("_sum"))
    key_window = Window.partitionBy(*keys)
    offsets = slice_sums.select(
        *keys,
        "_slice",
        (F.sum("_sum").over(key_window.orderBy("_slice")) - F.col("_sum")).alias(
            "_offset"
        ),
        F.sum("_sum").over(key_window).alias("total"),
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = sliced.withColumn("_inside", F.sum(amount).over(slice_window))
    return join_null_safe(local_sums, offsets, [*keys, "_slice"]).select(
        *df.columns, (F.col("_offset") + F.col("_inside")).alias("running"), "total"
    )


def with_rolling_stats(
    df: DataFrame,
    key: str,
    time: str,
    value: str,
    window_length: int,
    landmark_times: Sequence[int] = (),
    slices_per_cell: int = 1,
) -> DataFrame:
    """Add `count`, `sum`, `min` and `max` of the key's values in (time - window_length, time].

    Slices are as long as the window, so every window is the tail of one slice plus the head of the
    next. Both are running aggregates, so the cost is two sorts regardless of window size, and the
    sum is never computed as the difference of two larger sums.

    A row with a null value is a probe: it receives the statistics without contributing to them. If
    `landmark_times` sampled from the probes are given, slices with a burst of probes are salted.

    Each task receives a key's slices in cells of `slices_per_cell` consecutive slices, and only
    the values in a cell's last slice are shuffled twice. This setting never affects the result.
    """
    is_event = F.col(value).isNotNull()
    is_original = F.col("_shift") == 0
    salted = _repartition_by_slice(
        df, key, time, is_event, window_length, landmark_times, slices_per_cell
    )

    def running_stats(
        prefix: str, condition: Column, *order_by: Column | str
    ) -> dict[str, Column]:
        running_window = Window.partitionBy("_slice", key, "_salt", "_cell").orderBy(
            *order_by
        )
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        masked_value = F.when(condition, F.col(value))
        return {
            f"_{prefix}_count": F.count(masked_value).over(running_window),
            f"_{prefix}_sum": F.sum(
                F.coalesce(masked_value.cast("double"), F.lit(0.0))
            ).over(running_window),
            f"_{prefix}_min": F.min(masked_value).over(running_window),
            f"_{prefix}_max": F.max(masked_value).over(running_window),
        }

    tail_stats = salted.withColumns(
        running_stats("tail", ~is_original, F.desc("_offset"), "_shift")
    )
    stats = tail_stats.filter(is_original).withColumns(
        running_stats("head", F.lit(True), "_offset", ~is_event)
    )
    return stats.filter(~is_event | (F.col("_salt") == 0)).select(
        *df.columns,
        (F.col("_head_count") + F.col("_tail_count")).alias("count"),
        (F.col("_head_sum") + F.col("_tail_sum")).alias("sum"),
        F.least("_head_min", "_tail_min").alias("min"),
        F.greatest("_head_max", "_tail_max").alias("max"),
    )


def with_exponential_averages(
    df: DataFrame, key: str, step: str, value: str, spans: Mapping[str, int]
) -> DataFrame:
    """Add an exponential moving average of `value` per span, seeded with the key's first value.

    Rows must be unique on `key` and the integer `step`. With d = (span - 1) / (span + 1), the
    average at row i of a slice is d^i * (initial + (1 - d) * sum of value_j / d^j), which is a
    running sum. Each slice's initial average is derived from one summary row per earlier slice.
    """
    if min(spans.values()) < _MIN_SPAN:
        raise ValueError(
            f"spans below {_MIN_SPAN} would overflow the weights within a slice"
        )
    decays = {name: (span - 1) / (span + 1) for name, span in spans.items()}
    slice_window = Window.partitionBy(key, "_slice").orderBy(step)
    slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = df.withColumns(
        {
            "_slice": floor_div(F.col(step), _STEPS_PER_SLICE),
            "_value": F.col(value).cast("double"),
        }
    ).withColumn("_row", F.row_number().over(slice_window))

    def partial_ema(decay: float) -> Column:
        weight = F.pow(decay, "_row")
        return F.sum(F.col("_value") / weight).over(slice_window) * weight * (1 - decay)

    partials = numbered.withColumns(
        {name: partial_ema(decay) for name, decay in decays.items()}
    )
    summaries = partials.groupBy(key, "_slice").agg(
        F.min_by("_value", "_row").alias("_first"),
        F.max("_row").alias("_rows"),
        *(F.max_by(name, "_row").alias(name) for name in decays),
    )
    initial_averages = _compute_initial_averages(summaries, key, decays)
    averages = [
        (F.col("_opening")[name] * F.pow(decay, "_row") + F.col(name)).alias(name)
        for name, decay in decays.items()
    ]
    return join_null_safe(partials, initial_averages, [key, "_slice"]).select(
        *df.columns, *averages
    )


def _repartition_by_slice(
    df: DataFrame,
    key: str,
    time: str,
    is_event: Column,
    window_length: int,
    landmark_times: Sequence[int],
    slices_per_cell: int,
) -> DataFrame:
    """Shuffle rows to their `_slice`, replicating events to the next slice with a `_shift` of 1.

    To reduce shuffle size, slice IDs, offsets and event copies whose next slice is in the same
    `_cell` are derived after the shuffle. Each additional salt of a burst forms its own cell.
    """
    slice_id = floor_div(F.col(time), window_length) + F.col("_shift")
    is_original = F.col("_shift") == 0
    is_unsalted = F.col("_salt") == 0
    cell_id = F.when(is_unsalted, floor_div(slice_id, slices_per_cell)).otherwise(
        slice_id
    )
    in_last_slice = (
        F.pmod(time, F.lit(slices_per_cell * window_length))
        >= (slices_per_cell - 1) * window_length
    )
    is_copied_in_cell = is_event & is_unsalted & ~in_last_slice.eqNullSafe(True)

    shifts = F.when(is_event, F.lit([0, 1])).otherwise(F.lit([0]))
    replicated = df.withColumn("_shift", F.explode(shifts)).withColumn(
        "_slice", slice_id
    )
    salted = with_salt(
        replicated,
        ~is_event,
        (timestamp // window_length for timestamp in landmark_times),
    )
    shuffle_input = salted.filter(is_original | ~is_copied_in_cell).drop("_slice")

    # Fix the partition count: AQE coalesces by shuffle size, a poor proxy for memory use here.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shifts_in_cell = F.when(is_copied_in_cell, F.lit([0, 1])).otherwise(
        F.array("_shift")
    )
    return (
        shuffle_input.repartition(num_partitions, cell_id, key, "_salt")
        .withColumn("_cell", cell_id)
        .withColumn("_shift", F.explode(shifts_in_cell))
        .withColumns(
            {"_slice": slice_id, "_offset": F.pmod(time, F.lit(window_length))}
        )
    )


def _compute_initial_averages(
    summaries: DataFrame, key: str, decays: Mapping[str, float]
) -> DataFrame:
    """Return each slice's initial averages, accumulated over all earlier slices, as `_opening`.

    A segment of n rows maps an average a to a * d^n plus its own contribution. This is a prefix
    scan: each round merges every segment with the preceding one of equal length, until the weight
    of all older rows is negligible.
    """
    key_window = Window.partitionBy(key).orderBy("_slice")
    seed = F.when(F.lag("_slice").over(key_window).isNull(), F.col("_first")).otherwise(
        0.0
    )
    segments = summaries.withColumns(
        {
            name: seed * F.pow(decay, "_rows") + F.col(name)
            for name, decay in decays.items()
        }
    )
    for level in range(
        math.ceil(math.log(_NEGLIGIBLE_WEIGHT, max(decays.values()))).bit_length()
    ):
        previous = {
            name: F.lag(name, 2**level, 0).over(key_window)
            for name in ("_rows", *decays)
        }
        previous |= {
            name: previous[name] * F.pow(decay, "_rows")
            for name, decay in decays.items()
        }
        segments = segments.withColumns(
            {name: previous[name] + F.col(name) for name in previous}
        )
    averages = [
        F.coalesce(F.lag(name).over(key_window), "_first").alias(name)
        for name in decays
    ]
    return segments.select(key, "_slice", F.struct(*averages).alias("_opening"))
