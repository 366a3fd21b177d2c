"""Tests for the liquidation backtest on synthetic prices from a high-volume market."""

import random
from statistics import median_low

import pytest

from tests.comparing import assert_rows_equal
from tests.made_up import make_df, make_tick
from tickplay.plans import wipeouts


@pytest.mark.parametrize("slice_rows", [1, 16])
def test_high_volume_day_is_backtested_in_bounded_slices(
    spark, monkeypatch, slice_rows
):
    rng = random.Random(5)
    prices = [(7000 * n, 1000 - 3 * n + rng.randint(-60, 60)) for n in range(200)]
    expected = []
    for leverage in (2, 10, 100):
        durations_ms = []
        for entry_ms, entry_price in prices:
            liquidation_price = entry_price * (leverage - 1) // leverage
            durations_ms += [
                ts - entry_ms
                for ts, price in prices
                if ts > entry_ms and price <= liquidation_price
            ][:1]
        within_minute_count = sum(duration <= 60_000 for duration in durations_ms)
        expected.append(
            (
                "A",
                leverage,
                len(prices),
                len(durations_ms),
                within_minute_count,
                median_low(durations_ms),
            )
        )

    max_group_sizes = []
    original_backwards = wipeouts._backwards

    def spy_backwards(df, *group_cols):
        max_group_sizes.append(
            max(row["count"] for row in df.groupBy(*group_cols).count().collect())
        )
        return original_backwards(df, *group_cols)

    monkeypatch.setattr(wipeouts, "_backwards", spy_backwards)
    ticks_df = make_df(
        spark, "tick_store", [make_tick("A", *price) for price in prices]
    )
    assert_rows_equal(
        wipeouts.backtest_liquidations(ticks_df, [2, 10, 100], slice_rows), expected
    )
    assert max(max_group_sizes) <= slice_rows + len(prices) // slice_rows
