"""Test physical plan properties that affect performance but are not visible in query results."""

import re

import pytest

from tickplay.operators import joins
from tickplay.plans import (
    play_pricing,
    play_stats,
    players,
    prices,
    report,
    tick_audit,
    ticks,
)
from tickplay.sources.tables import read_tables

PLAYS = "game_plays"
STORE = "tick_store"
LOG = "tick_messages"
MARKETS = "market_codes"
ANALYSES = {
    report.tally: [PLAYS],
    play_stats.quality_report: [PLAYS, MARKETS],
    play_stats.daily_report: [PLAYS],
    play_stats.sell_time_quantiles: [PLAYS],
    play_pricing.sell_prices: [PLAYS, STORE],
    play_pricing.round_price_range: [PLAYS, STORE],
    players.profiles: [PLAYS],
    players.sessions: [PLAYS],
    prices.cross_quote_premium: [STORE],
    prices.exponential_averages: [STORE],
    prices.gaps: [STORE],
    tick_audit.partition_progress: [LOG],
    tick_audit.write_conflicts: [LOG],
}


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(analysis, *tables):
        analysis(*read_tables(spark, sample_dir, *tables)).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan_text):
    return sorted(
        re.findall(r"(\w+):", line)
        for line in re.findall("ReadSchema: (.*)", plan_text)
    )


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda analysis: analysis.__name__)
def test_plan_has_no_cross_join_single_partition_or_python_udf(plan, analysis):
    plan_text = plan(analysis, *ANALYSES[analysis])
    assert not re.search(
        "Cartesian|NestedLoop|Arguments: SinglePartition|Python|Pandas", plan_text
    )


def test_full_report_scans_each_json_column_once(plan):
    assert get_scanned_columns(plan(report.tally, PLAYS)) == [
        ["coins", "balance"],
        [
            *("remainingTime_1", "remainingTime_2", "remainingTime_3"),
            *("leverage", "aiRecommend_1", "aiRecommend_2", "balance"),
        ],
        ["userSellTime_1", "userSellTime_2", "userSellTime_3", "balance"],
    ]


def test_single_snapshot_prunes_unused_columns(plan):
    plan_text = plan(
        lambda df: report.tally(df, [report.SNAPSHOTS["leverage_ratio"]]), PLAYS
    )
    assert get_scanned_columns(plan_text) == [["leverage"]]


def test_price_filter_is_pushed_down(plan):
    plan_text = plan(prices.candles, STORE)
    assert re.search(r"PushedFilters: .*GreaterThan\(trade_price", plan_text)
    assert get_scanned_columns(plan_text) == [
        ["code", "trade_timestamp", "trade_price"]
    ]


def test_filters_do_not_duplicate_message_parsing(plan):
    plan_text = plan(lambda df: ticks.filter_markets(ticks.parse_ticks(df)), LOG)
    assert re.findall(r"StructField\(trade_price,(\w+)", plan_text) == [
        "StringType",
        "DecimalType",
    ]


def test_leaderboard_limit_is_applied_before_shuffle(plan):
    assert re.search(
        r"row_number\(\), 100, Partial", plan(players.daily_leaderboard, PLAYS)
    )


@pytest.mark.parametrize(
    "analysis, table, key",
    [
        (players.leverage_transitions, PLAYS, "username"),
        (prices.moving_average, STORE, "code"),
        (prices.daily_risk, STORE, "code"),
        (prices.chart_series, STORE, "code"),
    ],
)
def test_shuffles_never_partition_by_hot_key_alone(plan, analysis, table, key):
    shuffle_keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan(analysis, table))
    assert shuffle_keys
    assert not any(re.fullmatch(rf"{key}#\d+", columns) for columns in shuffle_keys)


def test_as_of_join_shuffles_inputs_once(spark, sample_dir, capsys):
    priced_df = play_pricing.sell_prices(*read_tables(spark, sample_dir, PLAYS, STORE))
    priced_df.collect()
    priced_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert final_plan.count("ReusedExchange") == 1
    assert final_plan.count("FileScan") == 2


def test_price_range_shuffles_most_ticks_once_without_derived_columns(
    spark, sample_dir
):
    plays_df, ticks_df = read_tables(spark, sample_dir, PLAYS, STORE)
    ranges_df = play_pricing.round_price_range(plays_df, ticks_df)
    position_count = len(ranges_df.collect())
    last_stage = ranges_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    shuffle = last_stage.collectLeaves().head().shuffle()
    records_written = shuffle.metrics().apply("shuffleRecordsWritten").value()
    assert (
        1 <= (records_written - position_count) / prices.priced(ticks_df).count() < 1.5
    )
    assert not {"_number", "_slice", "_offset"} & set(shuffle.schema().fieldNames())


def count_merge_tasks(plan_text):
    (task_count,) = set(
        re.findall(r"_salt#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan_text)
    )
    return int(task_count)


def test_balance_audit_task_count_scales_with_positions(
    spark, sample_dir, plan, monkeypatch
):
    plays_df, ticks_df = read_tables(spark, sample_dir, PLAYS, STORE)
    position_count = sum(
        row.coins for row in play_pricing.balance_audit(plays_df, ticks_df).collect()
    )
    row_count = position_count + prices.priced(ticks_df).count()
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 100)
    assert (
        row_count
        <= 100 * count_merge_tasks(plan(play_pricing.balance_audit, PLAYS, STORE))
        < 2 * row_count
    )


@pytest.mark.parametrize("rows", [10**7, 10**8])
def test_as_of_join_rows_per_task_stay_bounded(spark, plan, rows):
    probes_df = spark.range(rows).selectExpr("id % 7 AS key", "id AS time", "id")
    events_df = probes_df.withColumnRenamed("id", "value")
    plan_text = plan(
        lambda: joins.as_of_join(probes_df, events_df, "key", "time", "value")
    )
    assert 2 * rows / count_merge_tasks(plan_text) <= 250_000


def test_sell_prices_task_count_scales_with_sells(spark, sample_dir, plan, monkeypatch):
    plays_df, ticks_df = read_tables(spark, sample_dir, PLAYS, STORE)
    row_count = (
        play_pricing.sell_prices(plays_df, ticks_df).count()
        + prices.priced(ticks_df).count()
    )
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 100)
    assert (
        row_count
        <= 100 * count_merge_tasks(plan(play_pricing.sell_prices, PLAYS, STORE))
        < 2 * row_count
    )
