"""Test the sliced and tiled operators against brute-force Python reference implementations."""

import itertools
import math
import random
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.made_up import INF, NAN, at
from tickplay.functions.numbers import ceil_div, floor_div
from tickplay.functions.times import epoch_ms_to_date, is_on_days, to_utc_date
from tickplay.operators.bursts import time_slice_id, with_salt
from tickplay.operators.components import connected_components
from tickplay.operators.correlation import compute_pairwise_correlations
from tickplay.operators.joins import as_of_join
from tickplay.operators.quantiles import exact_quantile, with_ranks
from tickplay.operators.sequences import (
    with_exponential_averages,
    with_lag,
    with_running_total,
    with_rolling_stats,
)

BURSTS = [-31, 0, 1, 12, 40] * 20


def table(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), columns)
    ).repartition(3)


def series(count, span, seed=0):
    """Return sorted (key, time, value) rows, unique by key and time and skewed toward one key."""
    rng = random.Random(seed)
    key_times = {
        (rng.choice("aaaabc"), rng.randrange(-span, span)) for _ in range(count)
    }
    return [(key, time, rng.randrange(1, 50)) for key, time in sorted(key_times)]


def group_by_key(rows):
    return [list(group) for _, group in itertools.groupby(rows, lambda row: row[0])]


def test_floor_and_ceil_div_are_exact_across_int64_range(spark):
    values = [-(2**63), -1001, -1000, -1, 0, 999, 2**53 + 1, 2**63 - 1]
    df = table(spark, [(value,) for value in values], "value")
    assert_rows_equal(
        df.select(floor_div(df.value, 1000), ceil_div(df.value, 1000)),
        [(value // 1000, -(-value // 1000)) for value in values],
    )


def test_day_boundary_is_utc_midnight(spark):
    df = table(
        spark, [(at(microseconds=-1), -1), (at(), 2**63 - 1)], "instant", "millis"
    )
    is_selected_day = is_on_days("instant", [date(2025, 3, 10), date(2025, 3, 12)])
    assert_rows_equal(
        df.select(
            to_utc_date("instant"), is_selected_day, epoch_ms_to_date(F.col("millis"))
        ),
        [
            (date(2025, 3, 11), False, date(1969, 12, 31)),
            (date(2025, 3, 12), True, None),
        ],
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.floats() | st.floats(1, 1 + 1e-9), max_size=60),
    st.integers(1, 100),
)
@example([1 + step * 2**-52 for step in range(9)] + [1.01, 1.000001], 50)
@example([5e-324 * step for step in range(-40, 300)], 90)
@example([1.7e308 + step * 1e305 for step in range(40)] + [INF, -INF, NAN], 70)
@example([0.0, -0.0, 0.0, 1.0], 50)
def test_exact_quantile_matches_nearest_rank(spark, values, percent):
    sorted_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    expected = (
        sorted_values[-(-len(sorted_values) * percent // 100) - 1]
        if sorted_values
        else None
    )
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.float64())}))
    assert exact_quantile(df, "value", percent) == expected


@pytest.mark.parametrize("cuts", [[0.0], [-7.5, 3.0, 99.0], [1.0, 2.0, 3.0, 4.0]])
def test_ranks_are_independent_of_bucket_boundaries(spark, cuts):
    rng = random.Random(0)
    values = [3.0] * 6 + [0.0, -0.0, math.nextafter(3, 4), *map(float, range(-3, 9))]
    rows = [
        (row_id, rng.choice(values), rng.choice([1, 1, 2, None]))
        for row_id in range(200)
    ]
    expected = [
        (
            row_id,
            1 + sum(other > value for _, other, _ in rows),
            1
            + sum(
                other > value and other_group == group for _, other, other_group in rows
            ),
            sum(other < value for _, other, _ in rows),
            len(rows),
        )
        for row_id, value, group in rows
    ]
    ranked_df = with_ranks(
        table(spark, rows, "id", "value", "group"), "value", "group", cuts
    )
    assert_rows_equal(ranked_df.drop("value", "group"), expected)


@pytest.mark.parametrize(
    "slice_ms, max_age", [(1, None), (7, 3), (7, 20), (1000, None)]
)
def test_as_of_join_matches_latest_event(spark, slice_ms, max_age):
    events = series(60, 80)
    probes = [*series(200, 100, seed=1), ("unknown", 0, 0)]

    def get_latest_value(key, time):
        by_age = {
            time - ts: value for k, ts, value in events if k == key and ts <= time
        }
        return (
            by_age[min(by_age)]
            if by_age and min(by_age) <= (max_age or math.inf)
            else None
        )

    def run_join(rows, **options):
        events_df = table(spark, events, "key", "time", "value")
        probes_df = table(spark, rows, "key", "time", "wait")
        options |= {
            "max_age_ms": max_age,
            "slice_ms": slice_ms,
            "landmark_times": BURSTS,
        }
        return as_of_join(probes_df, events_df, "key", "time", "value", **options)

    assert_rows_equal(
        run_join(probes * 2),
        [(*probe, get_latest_value(*probe[:2])) for probe in probes * 2],
    )
    assert_rows_equal(
        run_join(
            probes, delays={"now": F.lit(0), "then": F.col("wait")}, max_delay_ms=49
        ),
        [
            (
                key,
                ts,
                delay,
                get_latest_value(key, ts),
                get_latest_value(key, ts + delay),
            )
            for key, ts, delay in probes
        ],
    )


@pytest.mark.parametrize("width", [1, 5, 1000])
def test_lag_and_running_total_cross_slice_boundaries(spark, width):
    rows = series(200, 100)
    args = table(spark, rows, "key", "time", "value"), ["key"], ["time"]
    slice_by = floor_div(F.col("time"), width)
    expected_lags, expected_totals = [], []
    for group in group_by_key(rows):
        values = [value for *_, value in group]
        for i, row in enumerate(group):
            expected_lags.append((*row, *[None, None, *values][i : i + 2]))
            expected_totals.append((*row, sum(values[: i + 1]), sum(values)))

    def compute_lags(predicate):
        lagged_df = with_lag(*args, slice_by, ["value"], depth=2, keep=predicate)
        return lagged_df.select(
            "key", "time", "value", "previous_2.value", "previous.value"
        )

    assert_rows_equal(compute_lags(None), expected_lags)
    expected_filtered = [row for row in expected_lags if (row[3] or 0) > 40]
    assert_rows_equal(compute_lags(F.col("previous_2.value") > 40), expected_filtered)
    assert_rows_equal(
        with_running_total(*args, slice_by, F.col("value")), expected_totals
    )


def test_time_slice_id_splits_bursts_and_preserves_order(spark):
    row_id = F.col("id")
    micros = (
        F.when(row_id % 3 == 0, 5000)
        .when(row_id % 3 == 1, row_id)
        .otherwise(row_id * 10**7)
    )
    df = spark.range(60_000).select(
        F.xxhash64(row_id).alias("id"), F.timestamp_micros(micros).alias("time")
    )
    sliced_df = df.withColumn("slice", time_slice_id(df, "time", "id")).orderBy(
        "time", "id"
    )
    slice_ids = sliced_df.toArrow()["slice"].to_numpy()
    assert (np.diff(slice_ids) >= 0).all()
    assert np.unique_counts(slice_ids).counts.max() < 600


def test_salting_spreads_skewed_probes_and_replicates_events(spark):
    df = spark.range(3000).withColumn("_slice", F.col("id") % 2)
    is_probe = F.col("id") >= 2
    grouped = with_salt(df, is_probe, [1] * 100).groupBy("_slice", "_salt")
    unsalted, *salted = sorted(
        grouped.agg(F.count_if(is_probe), F.count_if(~is_probe)).collect()
    )
    assert unsalted == (0, 0, 1499, 1)
    assert sum(probe_count for _, _, probe_count, _ in salted) == 1499
    assert all(
        probe_count < 500 and event_count == 1
        for _, _, probe_count, event_count in salted
    )


@pytest.mark.parametrize("length", [1, 10])
def test_rolling_window_excludes_start_and_includes_end(spark, length):
    events = series(150, 60)
    rows = events + [(key, time, None) for key, time, _ in series(150, 80, seed=1)]

    def expected_stats(key, time):
        values = [
            value for k, ts, value in events if k == key and time - length < ts <= time
        ]
        return (
            len(values),
            float(sum(values)),
            min(values, default=None),
            max(values, default=None),
        )

    timeline_df = table(spark, rows, "key", "time", "value")
    actual_df = with_rolling_stats(timeline_df, "key", "time", "value", length, BURSTS)
    assert_rows_equal(actual_df, [(*row, *expected_stats(*row[:2])) for row in rows])


@pytest.mark.parametrize("slices_per_cell", [1, 2, 5])
def test_rolling_stats_handle_nulls_and_duplicates_for_any_cell_size(
    spark, slices_per_cell
):
    events = [*series(150, 60), *[(None, 9, 4), ("a", 49, 3), ("a", None, 8)] * 2]
    probes = [(key, time, None) for key, time, _ in series(150, 80, seed=1)]
    probes += [
        *probes[:5],
        (None, 12, None),
        ("a", 50, None),
        ("a", None, None),
        ("z", 0, None),
    ]
    rows = events + probes

    def is_in_window(time, ts):
        return time == ts if None in (time, ts) else time - 10 < ts <= time

    def expected_stats(key, time):
        values = [
            value for k, ts, value in events if k == key and is_in_window(time, ts)
        ]
        return (
            len(values),
            float(sum(values)),
            min(values, default=None),
            max(values, default=None),
        )

    timeline_df = table(spark, rows, "key", "time", "value")
    args = "key", "time", "value", 10, BURSTS, slices_per_cell
    actual_df = with_rolling_stats(timeline_df, *args)
    assert_rows_equal(actual_df.select("key", "time", "value"), rows)
    assert_rows_equal(
        actual_df.filter("value IS NULL"),
        [(*row, *expected_stats(*row[:2])) for row in probes],
    )
    assert with_rolling_stats(timeline_df.limit(0), *args).isEmpty()


def test_exponential_averages_match_recurrence_across_slices(spark):
    rows = [
        *series(40, 9000),
        *(("full", step, 1 + step % 7) for step in range(-10, 3000)),
    ]
    expected = []
    for group in group_by_key(rows):
        fast = slow = group[0][2]
        for row in group:
            fast = fast + (row[2] - fast) * 2 / 6
            slow = slow + (row[2] - slow) * 2 / 27
            expected.append((*row, fast, slow))
    closes_df = table(spark, rows, "key", "step", "value")
    actual_df = with_exponential_averages(
        closes_df, "key", "step", "value", {"fast": 5, "slow": 26}
    )
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("tile_keys, tile_steps", [(2, 7), (64, 2048)])
def test_correlations_are_independent_of_tile_size(spark, tile_keys, tile_steps):
    rng = random.Random(0)
    keys = [*"abcdefg", "😀", "￮"]
    values = {
        key: {n: rng.gauss(0, 1) for n in rng.sample(range(-15, 15), 12)}
        for key in keys
    }
    values |= {"constant": dict.fromkeys(range(10), 0.1), "alone": {99: 1.0}}
    expected = []
    for a, b in itertools.combinations(sorted(values), 2):
        if common_steps := values[a].keys() & values[b].keys():
            pair = np.array(
                [[values[key][step] for step in common_steps] for key in (a, b)]
            )
            has_variance = np.ptp(pair, axis=1).all()
            expected.append(
                (
                    a,
                    b,
                    len(common_steps),
                    np.corrcoef(pair)[0, 1].item() if has_variance else None,
                )
            )
    rows = [
        (key, step, value)
        for key, steps in values.items()
        for step, value in steps.items()
    ]
    returns_df = table(spark, rows, "key", "step", "value")
    actual_df = compute_pairwise_correlations(
        returns_df, "key", "step", "value", tile_keys, tile_steps
    )
    assert_rows_equal(actual_df, expected)


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 150))]
    edges += [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300)]
    components = {0: range(60), 100: range(100, 151), 200: range(200, 203)}
    assert_rows_equal(
        connected_components(table(spark, edges, "one", "other"), "one", "other"),
        [(node, min_node) for min_node, nodes in components.items() for node in nodes],
    )
