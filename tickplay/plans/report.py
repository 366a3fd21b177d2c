"""The clickstream report: twenty snapshots covering all plays and the top decile by balance.

Every snapshot reports ratios or averages per group, and both can be derived from sums. Plays are
therefore first reduced to additive aggregates: one row of sums and counts per snapshot and group.
Snapshots that need the same columns share one scan, and aggregates from separate inputs can be
merged by summing.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickplay.functions.numbers import percent
from tickplay.plans.plays import (
    HINTS,
    PAGES,
    SLOTS,
    coin_list,
    page_time,
    parse_sells,
    explode_raw_sells,
    with_top_decile_flag,
)
from tickplay.sources.schemas import DOUBLE, FLAG, LONG, TEXT, build_schema

_KEY_TYPES = {
    "coin": TEXT,
    "leverage": LONG,
    "aiRecommend_1": FLAG,
    "aiRecommend_2": FLAG,
}


@dataclass(frozen=True)
class Snapshot:
    """Definition of one published report file.

    Groups `facts` by `key`, or produces a single row if there is no key. Outputs `avg_NAME` for
    each `averaged` column or, if there are none, each group's `count` and `ratio` in percent.
    """

    name: str
    facts: Callable[[DataFrame], DataFrame]
    key: str | None = None
    averaged: tuple[str, ...] = ()
    has_null_group: bool = True
    top_only: bool = False
    rounded: bool = False

    @property
    def measures(self) -> list[str]:
        """The published columns other than the key."""
        return [f"avg_{name}" for name in self.averaged] or ["count", "ratio"]


def _build_play_facts(plays: DataFrame) -> DataFrame:
    """Build one fact row per play."""
    return plays.select(
        "is_top",
        "leverage",
        *(F.col(f"airecommend_{hint}").alias(f"aiRecommend_{hint}") for hint in HINTS),
        *(page_time(page).alias(f"time_{page}") for page in PAGES),
        "balance",
        F.lit(1).alias("weight"),
    )


def _build_selection_facts(plays: DataFrame) -> DataFrame:
    """Build one weighted fact row per element of each distinct coin list, including nulls."""
    selection_counts = plays.groupBy("is_top", "coins").agg(
        F.count("*").alias("weight")
    )
    return selection_counts.select(
        "is_top", F.explode(coin_list()).alias("coin"), "weight"
    )


def _build_sell_facts(plays: DataFrame) -> DataFrame:
    """Build one weighted fact row per distinct sell; grouping is far cheaper than parsing."""
    grouped_raw_sells = explode_raw_sells(plays, "is_top").groupBy(
        "is_top", "slot", "sell"
    )
    sells = parse_sells(grouped_raw_sells.agg(F.count("*").alias("weight")))
    return sells.withColumns(
        {
            f"sell_time_{slot}": F.when(F.col("slot") == slot, F.col("sell_time"))
            for slot in SLOTS
        }
    )


_BALANCE_COLUMNS = ("balance",)
_PAGE_TIME_COLUMNS = ("time_1", "time_2", "time_3")
_SELL_TIME_COLUMNS = ("sell_time",)
_SLOT_TIME_COLUMNS = ("sell_time_1", "sell_time_2", "sell_time_3")
_top_decile_snapshot = partial(Snapshot, top_only=True)

ALL_PLAY_REPORT = (
    Snapshot("coin_ratio", _build_selection_facts, "coin"),
    Snapshot("page_time_avg", _build_play_facts, averaged=_PAGE_TIME_COLUMNS),
    Snapshot("sell_time_avg", _build_sell_facts, averaged=_SLOT_TIME_COLUMNS),
    Snapshot(
        "coin_avg_sell_time",
        _build_sell_facts,
        "coin",
        _SELL_TIME_COLUMNS,
        has_null_group=False,
    ),
    Snapshot("leverage_ratio", _build_play_facts, "leverage"),
    Snapshot("ai_recommend_1_ratio", _build_play_facts, "aiRecommend_1"),
    Snapshot("ai_recommend_2_ratio", _build_play_facts, "aiRecommend_2"),
    Snapshot("avg_balance", _build_play_facts, averaged=_BALANCE_COLUMNS),
    Snapshot("leverage_avg_balance", _build_play_facts, "leverage", _BALANCE_COLUMNS),
    Snapshot(
        "ai_recommend_1_avg_balance",
        _build_play_facts,
        "aiRecommend_1",
        _BALANCE_COLUMNS,
    ),
    Snapshot(
        "ai_recommend_2_avg_balance",
        _build_play_facts,
        "aiRecommend_2",
        _BALANCE_COLUMNS,
    ),
)
TOP_DECILE_REPORT = (
    _top_decile_snapshot(
        "top_10_percent_coin_ratio", _build_selection_facts, "coin", rounded=True
    ),
    _top_decile_snapshot(
        "top_10_percent_avg_sell_time_by_category",
        _build_sell_facts,
        averaged=_SLOT_TIME_COLUMNS,
    ),
    _top_decile_snapshot(
        "top_10_percent_coin_avg_sell_time",
        _build_sell_facts,
        "coin",
        _SELL_TIME_COLUMNS,
        has_null_group=False,
    ),
    _top_decile_snapshot(
        "top_10_percent_leverage_ratio", _build_play_facts, "leverage"
    ),
    _top_decile_snapshot(
        "top_10_percent_ai_recommend_1_ratio", _build_play_facts, "aiRecommend_1"
    ),
    _top_decile_snapshot(
        "top_10_percent_ai_recommend_2_ratio", _build_play_facts, "aiRecommend_2"
    ),
    _top_decile_snapshot(
        "top_10_percent_leverage_avg_balance",
        _build_play_facts,
        "leverage",
        _BALANCE_COLUMNS,
    ),
    _top_decile_snapshot(
        "top_10_percent_ai_recommend_1_avg_balance",
        _build_play_facts,
        "aiRecommend_1",
        _BALANCE_COLUMNS,
    ),
    _top_decile_snapshot(
        "top_10_percent_ai_recommend_2_avg_balance",
        _build_play_facts,
        "aiRecommend_2",
        _BALANCE_COLUMNS,
    ),
)
FULL_REPORT = ALL_PLAY_REPORT + TOP_DECILE_REPORT
SNAPSHOTS = {snapshot.name: snapshot for snapshot in FULL_REPORT}


def tally(plays: DataFrame, snapshots: Sequence[Snapshot] = FULL_REPORT) -> DataFrame:
    """Compute the additive aggregates for `snapshots`. `plays` is not deduplicated."""
    if any(snapshot.top_only for snapshot in snapshots):
        plays = with_top_decile_flag(plays)
    else:
        plays = plays.withColumn("is_top", F.lit(False))
    if all(snapshot.top_only for snapshot in snapshots):
        plays = plays.filter("is_top")

    aggregate_dfs = [
        _aggregate_facts(
            build_facts(plays),
            [snapshot for snapshot in snapshots if snapshot.facts is build_facts],
        )
        for build_facts in _deduplicate(snapshot.facts for snapshot in snapshots)
    ]
    ungrouped_snapshots = [snapshot for snapshot in snapshots if snapshot.key is None]
    if ungrouped_snapshots:
        # Ungrouped snapshots always output one row, even if no play contributes to it.
        aggregate_dfs.append(
            plays.sparkSession.range(1, numPartitions=1).select(
                _explode_snapshot_names(ungrouped_snapshots)
            )
        )
    return merge_aggregates(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), aggregate_dfs)
    )


def merge_aggregates(aggregates: DataFrame) -> DataFrame:
    """Sum partial aggregates by snapshot and group key.

    Coins are free text with unbounded cardinality, so their aggregation is spread across all
    tasks. The other snapshots have a few rows each, so a single shuffle by snapshot is reused for
    the sums, the ratios and the write.
    """
    group_cols = [
        name for name in aggregates.columns if name == "snapshot" or name in _KEY_TYPES
    ]
    sum_exprs = [
        F.sum(name).alias(name) for name in aggregates.columns if name not in group_cols
    ]
    partitioned = (
        aggregates if "coin" in group_cols else aggregates.repartition("snapshot")
    )
    return partitioned.groupBy(group_cols).agg(*sum_exprs)


def finalize_aggregates(
    aggregates: DataFrame, snapshots: Sequence[Snapshot] = FULL_REPORT
) -> DataFrame:
    """Compute the rows to publish, tagged by `snapshot`; columns that do not apply are null."""
    ratio = percent(F.col("count"), F.sum("count").over(Window.partitionBy("snapshot")))
    is_rounded = _is_in_snapshots(
        snapshot for snapshot in snapshots if snapshot.rounded
    )
    measure_exprs = {
        "count": F.col("count"),
        "ratio": F.when(is_rounded, F.round(ratio, 2)).otherwise(ratio),
    }
    for name in _get_averaged_columns(snapshots):
        measure_exprs[f"avg_{name}"] = F.try_divide(f"sum_{name}", f"count_{name}")

    def build_measure_column(measure: str) -> Column:
        has_measure = _is_in_snapshots(
            snapshot for snapshot in snapshots if measure in snapshot.measures
        )
        return F.when(has_measure, measure_exprs[measure]).alias(measure)

    return aggregates.select(
        "snapshot",
        *_get_key_columns(snapshots),
        *map(build_measure_column, _get_measure_columns(snapshots)),
    )


def build_aggregate_schema(snapshots: Sequence[Snapshot]) -> StructType:
    """Build the schema for storing the additive aggregates of `snapshots`."""
    key_fields = {name: _KEY_TYPES[name] for name in _get_key_columns(snapshots)}
    sum_fields = {f"sum_{name}": DOUBLE for name in _get_averaged_columns(snapshots)}
    count_fields = {f"count_{name}": LONG for name in _get_averaged_columns(snapshots)}
    return build_schema(
        snapshot=TEXT, **key_fields, count=LONG, **sum_fields, **count_fields
    )


def build_published_schema(snapshots: Sequence[Snapshot]) -> StructType:
    """Build a combined schema for reading the published files of all `snapshots`."""
    key_fields = {name: _KEY_TYPES[name] for name in _get_key_columns(snapshots)}
    measure_fields = {
        name: LONG if name == "count" else DOUBLE
        for name in _get_measure_columns(snapshots)
    }
    return build_schema(**key_fields, **measure_fields)


def unpivot_measures(
    published: DataFrame, snapshots: Sequence[Snapshot] = FULL_REPORT
) -> DataFrame:
    """Unpivot published rows, tagged by `snapshot`, into one row per group and measure."""
    key_cols = [F.col(name).cast("string") for name in _get_key_columns(snapshots)]
    group_key = F.coalesce(*key_cols, F.lit(None).cast("string")).alias("group_key")
    unpivoted = published.unpivot(
        ["snapshot", group_key], _get_measure_columns(snapshots), "measure", "value"
    )
    published_measures = [
        f"{snapshot.name}/{name}"
        for snapshot in snapshots
        for name in snapshot.measures
    ]
    return unpivoted.filter(
        F.concat_ws("/", "snapshot", "measure").isin(published_measures)
    )


def _aggregate_facts(facts: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Aggregate once by all keys, then fan out each row to the snapshots it contributes to."""
    weight = F.col("weight")
    sum_exprs = [F.sum(weight).alias("count")]
    for name in _get_averaged_columns(snapshots):
        value = F.col(name).cast("double")
        sum_exprs.append(F.sum(value * weight).alias(f"sum_{name}"))
        sum_exprs.append(
            F.sum(F.when(value.isNotNull(), weight)).alias(f"count_{name}")
        )
    aggregated = facts.groupBy("is_top", *_get_key_columns(snapshots)).agg(*sum_exprs)

    is_included = F.col("is_top") | _is_in_snapshots(
        s for s in snapshots if not s.top_only
    )
    for snapshot in snapshots:
        if not snapshot.has_null_group:
            is_included &= (F.col("snapshot") != snapshot.name) | F.col(
                snapshot.key
            ).isNotNull()
    masked_keys = {
        key: F.when(_is_in_snapshots(s for s in snapshots if s.key == key), F.col(key))
        for key in _get_key_columns(snapshots)
    }
    exploded = aggregated.select(_explode_snapshot_names(snapshots), "*").filter(
        is_included
    )
    return exploded.withColumns(masked_keys).drop("is_top")


def _explode_snapshot_names(snapshots: Sequence[Snapshot]) -> Column:
    return F.explode(F.lit([snapshot.name for snapshot in snapshots])).alias("snapshot")


def _is_in_snapshots(snapshots: Iterable[Snapshot]) -> Column:
    return F.col("snapshot").isin([snapshot.name for snapshot in snapshots])


def _get_key_columns(snapshots: Sequence[Snapshot]) -> list[str]:
    return _deduplicate(snapshot.key for snapshot in snapshots if snapshot.key)


def _get_averaged_columns(snapshots: Sequence[Snapshot]) -> list[str]:
    return _deduplicate(name for snapshot in snapshots for name in snapshot.averaged)


def _get_measure_columns(snapshots: Sequence[Snapshot]) -> list[str]:
    return _deduplicate(name for snapshot in snapshots for name in snapshot.measures)


def _deduplicate(items: Iterable) -> list:
    return list(dict.fromkeys(items))
