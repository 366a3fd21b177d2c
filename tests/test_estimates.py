"""Test that approximate counts and quantiles stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, run_sql_as_dicts
from tests.made_up import START
from tickplay.plans.players import (
    estimate_active_players,
    build_daily_sketches,
    find_frequent_players,
)
from tickplay.queries.players import active_players_approx
from tickplay.queries.plays import balance_quantiles_approx
from tickplay.queries.shared_sql import DECODED_MESSAGES_CTES, ALL_DELIVERIES_CTES
from tickplay.queries.ticks import tick_latency_approx


def assert_quantiles(values, estimates, error):
    """Assert that each estimate, keyed by percentile, is in `values` and within rank tolerance."""
    values = sorted(values)
    for percentile, estimate in estimates.items():
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        target_rank = -(-len(values) * percentile // 100)
        tolerance = error * len(values) + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance
    assert [estimates[percentile] for percentile in sorted(estimates)] == sorted(
        estimates.values()
    )


def test_balance_quantiles(spark, data_dir):
    balances = defaultdict(list)
    estimates = defaultdict(dict)
    for row in run_sql_as_dicts(
        data_dir, "SELECT * FROM game_plays WHERE NOT isnan(balance)"
    ):
        balances["all", None].append(row["balance"])
        balances["leverage", row["leverage"]].append(row["balance"])
    for row in balance_quantiles_approx(spark, str(data_dir)).collect():
        assert row.plays == len(balances[row.scope, row.leverage])
        estimates[row.scope, row.leverage][row.percent] = row.balance
    for group, values in balances.items():
        assert sorted(estimates[group]) == [10, 25, 50, 75, 90, 99]
        assert_quantiles(values, estimates[group], error=0.001)


def test_latency_percentiles(spark, data_dir):
    latencies = defaultdict(list)
    sql = f"""WITH {DECODED_MESSAGES_CTES}
        SELECT partition_id, CAST(timezone('UTC', logged_at) AS DATE) AS log_day,
            epoch_us(logged_at) // 1000 - "timestamp" AS ms
        FROM ticks"""
    for row in run_sql_as_dicts(data_dir, sql):
        latencies[row["partition_id"], row["log_day"]].append(row["ms"])
    for row in tick_latency_approx(spark, str(data_dir)).collect():
        values = latencies.pop((row.partition_id, row.log_day))
        assert (row.messages, row.max_ms) == (len(values), max(values))
        assert_quantiles(
            values, {50: row.p50_ms, 95: row.p95_ms, 99: row.p99_ms}, error=0.005
        )
    assert not latencies


def test_active_players(spark, data_dir):
    players_by_day = defaultdict(set)
    sql = f"WITH {ALL_DELIVERIES_CTES} SELECT play_day, username FROM parsed WHERE username IS NOT NULL"
    for row in run_sql_as_dicts(data_dir, sql):
        players_by_day[row["play_day"]].add(row["username"])
    rows = active_players_approx(spark, str(data_dir)).collect()
    assert sorted(row.play_day for row in rows) == sorted(players_by_day)
    for play_day, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 7, 10**6)):
            days = (
                day
                for day in players_by_day
                if 0 <= (play_day - day).days < window_days
            )
            exact_count = len(set().union(*(players_by_day[day] for day in days)))
            assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    plays_df = spark.range(400_000).select(
        F.concat(F.lit("p"), F.col("id") % 300_001).alias("username"),
        F.timestamp_add("day", F.col("id") % 2, F.lit(START)).alias("received_at"),
    )
    latest_row = (
        estimate_active_players(build_daily_sketches(plays_df))
        .orderBy(F.desc("play_day"))
        .first()
    )
    assert abs(latest_row.daily_players / 200_000 - 1) < 0.05
    assert abs(latest_row.total_players / 300_001 - 1) < 0.05


def test_finds_frequent_players_in_long_tail_distribution(spark):
    row_id = F.col("id")
    username = (
        F.when(row_id % 200 == 0, "on the limit")
        .when((row_id % 200 == 1) & (row_id > 1), "one short")
        .when((row_id > 150_000) & (row_id % 200 > 1), "guest")
        .otherwise(row_id.cast("string"))
    )
    assert_rows_equal(
        find_frequent_players(spark.range(200_000).select(username.alias("username"))),
        [("on the limit", 1000, 200_000), ("guest", 49_500, 200_000)],
    )
