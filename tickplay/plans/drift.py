"""Per-field distribution drift between each day's new plays and the historical baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickplay.functions.numbers import finite_or_null, percent
from tickplay.functions.times import to_utc_date
from tickplay.operators.quantiles import compute_range_boundaries, with_range_id
from tickplay.operators.sequences import with_running_total
from tickplay.plans.plays import HINTS, PAGES, SELL_COLUMNS, sell, deduplicate_plays
from tickplay.session import materialize

# Values sort by the double; the exact integer breaks ties between those that round to one double.
_VALUE_COLUMNS = ["number", "integer"]


def build_drift_report(old_plays: DataFrame, new_plays: DataFrame) -> DataFrame:
    """Return the missing-value ratios and exact `distance` per field and day of the new plays.

    `distance` is the Kolmogorov-Smirnov statistic: the maximum gap between the two empirical CDFs.
    It occurs at or just before one of the day's own values, so the baseline is sorted only once
    regardless of the number of days, and no field is sorted in a single task.
    """
    day = to_utc_date("received_at")
    combined = _count_field_values(old_plays, F.lit(None).cast("date")).union(
        _count_field_values(new_plays, day)
    )
    counts = materialize(combined, "value-counts")
    is_old = F.col("play_day").isNull()
    count = F.col("count")

    missing_count = F.sum(F.when(F.col("number").isNull(), count).otherwise(0))
    missing_ratios = counts.groupBy("play_day", "field").agg(
        percent(missing_count, F.sum(count)).alias("ratio")
    )
    old_missing_ratios = missing_ratios.filter(is_old).select(
        "field", F.col("ratio").alias("old_missing_ratio")
    )
    return (
        missing_ratios.filter(~is_old)
        .withColumnRenamed("ratio", "new_missing_ratio")
        .join(old_missing_ratios, "field", "left")
        .join(
            _compute_ks_distances(counts.filter(F.col("number").isNotNull())),
            ["play_day", "field"],
            "left",
        )
        .select(
            "play_day", "field", "old_missing_ratio", "new_missing_ratio", "distance"
        )
    )


def _count_field_values(plays: DataFrame, day: Column) -> DataFrame:
    scalar_columns = [f"remainingtime_{page}" for page in PAGES] + [
        f"airecommend_{n}" for n in HINTS
    ]
    integer_fields = {
        name: F.col(name).cast("bigint") for name in [*scalar_columns, "leverage"]
    }
    integer_fields |= {name: sell(name)["time"].cast("bigint") for name in SELL_COLUMNS}
    fields = integer_fields | {"play_day": day, "balance": finite_or_null("balance")}
    deduplicated = deduplicate_plays(
        plays, *(value.alias(name) for name, value in fields.items())
    )

    def build_entry(name: str, integer: Column) -> Column:
        number = F.col(name).cast("double").alias("number")
        return F.struct(F.lit(name).alias("field"), number, integer.alias("integer"))

    entries = [
        *(build_entry(name, F.col(name)) for name in integer_fields),
        build_entry("balance", F.lit(0)),
    ]
    unpivoted = deduplicated.select("play_day", F.inline(F.array(*entries)))
    return unpivoted.groupBy("play_day", "field", *_VALUE_COLUMNS).count()


def _compute_ks_distances(counts: DataFrame) -> DataFrame:
    old_count = F.when(F.col("play_day").isNull(), F.col("count")).otherwise(0)
    bucketed = with_range_id(
        counts, "number", compute_range_boundaries(counts, "number")
    )
    with_old_counts = bucketed.withColumn(
        "old_at", F.sum(old_count).over(Window.partitionBy("field", *_VALUE_COLUMNS))
    )
    # Baseline rows have a null `play_day`, so they sort first among rows with the same value.
    new_counts = (
        with_running_total(
            with_old_counts,
            ["field"],
            [*_VALUE_COLUMNS, "play_day"],
            F.col("_range"),
            old_count,
        )
        .withColumnsRenamed({"running": "old_up_to", "total": "old_total"})
        .filter(F.col("play_day").isNotNull())
    )
    group_keys = ["play_day", "field"]
    cumulative = with_running_total(
        new_counts, group_keys, _VALUE_COLUMNS, F.col("_range"), F.col("count")
    )

    def cdf_gap(old_running: Column, new_running: Column) -> Column:
        return F.abs(
            F.try_divide(old_running, F.col("old_total")) - new_running / F.col("total")
        )

    gap_at = cdf_gap(F.col("old_up_to"), F.col("running"))
    gap_before = cdf_gap(
        F.col("old_up_to") - F.col("old_at"), F.col("running") - F.col("count")
    )
    return cumulative.groupBy(group_keys).agg(
        F.max(F.greatest(gap_at, gap_before)).alias("distance")
    )
