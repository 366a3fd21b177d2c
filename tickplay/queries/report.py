"""Queries for the full clickstream report and its individual snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickplay.jobs.report import (
    publish_report,
    publish_tallies,
    read_published,
    read_report,
)
from tickplay.plans.plays import HINTS, top_plays
from tickplay.plans.report import SNAPSHOTS, tally
from tickplay.session import scratch_folder
from tickplay.sources.tables import read_table, table_path


def play_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all 20 snapshots and return one row per snapshot, group and measure."""
    results_dir = scratch_folder(spark, "report")
    publish_report(spark, table_path(data_dir, "game_plays"), results_dir)
    return read_report(spark, results_dir)


def coin_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's share of all selections."""
    return _publish_snapshot(spark, data_dir, "coin_ratio")


def page_time_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average seconds remaining on each setup page."""
    return _publish_snapshot(spark, data_dir, "page_time_avg")


def sell_time_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average sell time per slot, including sells with no coin."""
    return _publish_snapshot(spark, data_dir, "sell_time_avg")


def coin_avg_sell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average sell time per coin across all slots."""
    return _publish_snapshot(spark, data_dir, "coin_avg_sell_time")


def leverage_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of plays at each leverage."""
    return _publish_snapshot(spark, data_dir, "leverage_ratio")


def ai_recommend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of plays with and without each hint."""
    return _publish_hint_snapshots(spark, data_dir, "ai_recommend_{}_ratio")


def avg_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average final balance."""
    return _publish_snapshot(spark, data_dir, "avg_balance")


def leverage_avg_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average final balance at each leverage."""
    return _publish_snapshot(spark, data_dir, "leverage_avg_balance")


def ai_recommend_avg_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average final balance with and without each hint."""
    return _publish_hint_snapshots(spark, data_dir, "ai_recommend_{}_avg_balance")


def top_10_percent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of plays by balance, including ties, with the exact threshold."""
    return top_plays(read_table(spark, data_dir, "game_plays"))


def top_10_percent_coin_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's share of selections in the top 10% of plays, rounded to two decimals."""
    return _publish_snapshot(spark, data_dir, "top_10_percent_coin_ratio")


def top_10_percent_avg_sell_time_by_category(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the average sell time per slot for the top 10% of plays."""
    return _publish_snapshot(
        spark, data_dir, "top_10_percent_avg_sell_time_by_category"
    )


def top_10_percent_coin_avg_sell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average sell time per coin for the top 10% of plays."""
    return _publish_snapshot(spark, data_dir, "top_10_percent_coin_avg_sell_time")


def top_10_percent_leverage_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the top 10% of plays at each leverage."""
    return _publish_snapshot(spark, data_dir, "top_10_percent_leverage_ratio")


def top_10_percent_ai_recommend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the top 10% of plays with and without each hint."""
    return _publish_hint_snapshots(
        spark, data_dir, "top_10_percent_ai_recommend_{}_ratio"
    )


def top_10_percent_leverage_avg_balance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the average final balance of the top 10% of plays at each leverage."""
    return _publish_snapshot(spark, data_dir, "top_10_percent_leverage_avg_balance")


def top_10_percent_ai_recommend_avg_balance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the average final balance of the top 10% of plays with and without each hint."""
    return _publish_hint_snapshots(
        spark, data_dir, "top_10_percent_ai_recommend_{}_avg_balance"
    )


def ai_recommend_1_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published share of plays with and without hint 1."""
    return _publish_snapshot(spark, data_dir, "ai_recommend_1_ratio")


def ai_recommend_2_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published share of plays with and without hint 2."""
    return _publish_snapshot(spark, data_dir, "ai_recommend_2_ratio")


def ai_recommend_1_avg_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published average final balance of plays with and without hint 1."""
    return _publish_snapshot(spark, data_dir, "ai_recommend_1_avg_balance")


def ai_recommend_2_avg_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published average final balance of plays with and without hint 2."""
    return _publish_snapshot(spark, data_dir, "ai_recommend_2_avg_balance")


def top_10_percent_ai_recommend_1_ratio(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the published share of the top 10% of plays with and without hint 1."""
    return _publish_snapshot(spark, data_dir, "top_10_percent_ai_recommend_1_ratio")


def top_10_percent_ai_recommend_2_ratio(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the published share of the top 10% of plays with and without hint 2."""
    return _publish_snapshot(spark, data_dir, "top_10_percent_ai_recommend_2_ratio")


def top_10_percent_ai_recommend_1_avg_balance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the published average final balance of the top 10% with and without hint 1."""
    return _publish_snapshot(
        spark, data_dir, "top_10_percent_ai_recommend_1_avg_balance"
    )


def top_10_percent_ai_recommend_2_avg_balance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the published average final balance of the top 10% with and without hint 2."""
    return _publish_snapshot(
        spark, data_dir, "top_10_percent_ai_recommend_2_avg_balance"
    )


def _publish_snapshots(
    spark: SparkSession, data_dir: str, names: list[str]
) -> list[DataFrame]:
    snapshots = [SNAPSHOTS[name] for name in names]
    results_dir = scratch_folder(spark, "report")
    publish_tallies(
        tally(read_table(spark, data_dir, "game_plays"), snapshots),
        results_dir,
        snapshots,
    )
    return [read_published(spark, results_dir, [snapshot]) for snapshot in snapshots]


def _publish_snapshot(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _publish_snapshots(spark, data_dir, [name])[0]


def _publish_hint_snapshots(
    spark: SparkSession, data_dir: str, pattern: str
) -> DataFrame:
    """Publish one snapshot per hint and return their union, keyed by `hint` and `used`."""
    snapshot_dfs = _publish_snapshots(
        spark, data_dir, [pattern.format(hint) for hint in HINTS]
    )
    hint_1_df, hint_2_df = (
        df.select(F.lit(hint).alias("hint"), "*").withColumnRenamed(
            df.columns[0], "used"
        )
        for hint, df in zip(HINTS, snapshot_dfs)
    )
    return hint_1_df.union(hint_2_df)
