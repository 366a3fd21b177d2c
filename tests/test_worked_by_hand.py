"""Small synthetic cases with expected results computed by hand, not by a reference implementation."""

import json
from decimal import Decimal

from tests.comparing import assert_rows_equal
from tests.made_up import (
    NAN,
    START,
    START_MS,
    at,
    make_df,
    message,
    payload,
    plays,
    make_tick,
)
from tickplay.functions.times import DAY_MS, HOUR_MS
from tickplay.plans import markets, players, price_quality, tick_audit
from tickplay.plans.drift import build_drift_report
from tickplay.plans.wipeouts import backtest_liquidations
from tickplay.sources.landing import find_duplicate_files


def make_message_log(spark, *entries):
    """Build a message log DataFrame from (offset, partition, tick) tuples."""
    rows = [
        message(offset, payload(tick), partition) for offset, partition, tick in entries
    ]
    return make_df(spark, "tick_messages", rows)


def test_spike_deviates_from_both_adjacent_prices(spark):
    prices = [100, 110, 100, 0, 120, 121, 60, 120, 200]
    ticks = [make_tick("A", hour * HOUR_MS, price) for hour, price in enumerate(prices)]
    assert_rows_equal(
        price_quality.detect_spikes(make_df(spark, "tick_store", ticks)),
        [
            ("A", HOUR_MS, 110, 100, 100, 1.1),
            ("A", 2 * HOUR_MS, 100, 110, 120, 100 / 110),
            ("A", 6 * HOUR_MS, 60, 121, 120, 0.5),
        ],
    )


def test_quality_report_counts_each_violation(spark):
    ticks = [
        make_tick("A", START_MS, 5),
        make_tick("A", START_MS + 1, 0, change=None),
        make_tick("A", START_MS + 2, 5, high_price=Decimal(4), change="rise"),
        make_tick("a", START_MS, 5, timestamp=START_MS - 1),
    ]
    markets_df = make_df(spark, "market_codes", [{"market": "A"}])
    report_df = price_quality.build_quality_report(
        make_df(spark, "tick_store", ticks), markets_df
    )
    assert_rows_equal(report_df, [(START.date(), 4, 2, 1, 1, 2, 1, 1)])


def test_duplicate_file_references_earliest_copy(spark):
    files = [("c", 0, b"same"), ("a", 1, b"same"), ("b", 0, b"same"), ("d", 0, b"else")]
    files += [("e", 0, b""), ("f", 0, b"")]
    rows = [
        {"file_path": p, "modified_at": at(hours=h), "file_bytes": b}
        for p, h, b in files
    ]
    duplicates_df = find_duplicate_files(make_df(spark, "landing_files", rows))
    assert_rows_equal(
        duplicates_df.select("file_path", "first_path"), [("a", "b"), ("c", "b")]
    )


def test_reconciles_log_with_store(spark):
    logged_ticks = [
        ("A", 1, 1),
        ("A", 1, 2),
        ("B", 1, 1),
        ("B", 1, 2),
        ("C", 5, 1),
        ("D", 5, 1),
    ]
    log_df = make_message_log(
        spark,
        *(
            (n, 0, make_tick(*row))
            for n, row in enumerate([*logged_ticks, ("E", 6, 1)])
        ),
    )
    store_df = make_df(
        spark,
        "tick_store",
        [make_tick("A", 1, 2), make_tick("B", 1, 1), make_tick("C", 5, 9)],
    )
    assert_rows_equal(
        tick_audit.reconcile_log_with_store(log_df, store_df).select(
            "code", "status", "log_price", "store_price"
        ),
        [
            ("A", "current", 2, 2),
            ("B", "stale", 2, 1),
            ("C", "foreign", 1, 9),
            ("D", "lost", 1, None),
            ("E", "pending", 1, None),
        ],
    )


def test_write_conflicts_exclude_identical_messages(spark):
    original = make_tick("A", 1, 5)
    updated = make_tick("A", 1, 6)
    other = make_tick("B", 1, 5)
    entries = [(0, 0, original), (1, 3, original), (2, 0, updated), (2, 0, updated)]
    log_df = make_message_log(spark, *entries, (3, 0, other), (4, 1, other))
    assert_rows_equal(tick_audit.write_conflicts(log_df), [("A", 1, 3, 2, 2, 5, 6)])


def test_partition_progress_counts_duplicates_and_offset_gaps(spark):
    codes_by_offset = {62: "KRW-BTC", 63: "X", 64: "KRW-ETH", 67: "X", 200: "X"}
    entries = [
        (offset, 0, make_tick(code, 1, 1)) for offset, code in codes_by_offset.items()
    ]
    progress_df = tick_audit.partition_progress(
        make_message_log(spark, *entries, entries[0])
    )
    assert_rows_equal(progress_df, [(0, 6, 5, 62, 201, 134, 2, 2, at(seconds=200))])


def test_session_ends_after_more_than_thirty_minutes_of_inactivity(spark):
    times = [at(), at(minutes=30), at(minutes=60, microseconds=1)]
    rows = [
        {"username": "ann", "received_at": t, "balance": b}
        for t, b in zip(times, [1, 2, NAN])
    ]
    assert_rows_equal(
        players.sessions(
            plays(spark, *rows, rows[0] | {"play_id": 0}, {"username": None})
        ),
        [
            ("ann", 1, times[0], times[1], 2, 2.0),
            ("ann", 2, times[2], times[2], 1, None),
        ],
    )


def test_market_history_adds_version_for_each_change(spark):
    def make_body(name):
        return name and json.dumps(
            [{"market": "A", "korean_name": None, "english_name": name}]
        )

    names = enumerate(["Old", "Old", None, "New", "Old"])
    rows = [
        {"fetch_id": n, "fetched_at": at(hours=n), "body": make_body(name)}
        for n, name in names
    ]
    history_df = markets.history(make_df(spark, "market_feed", rows))
    assert_rows_equal(
        history_df.select("version", "valid_from", "valid_to", "english_name"),
        [
            (1, at(), at(hours=3), "Old"),
            (2, at(hours=3), at(hours=4), "New"),
            (3, at(hours=4), None, "Old"),
        ],
    )


def test_drift_is_max_distance_between_cumulative_distributions(spark):
    baseline_rows = [
        {"leverage": n, "remainingtime_3": 2**60, "balance": NAN}
        for n in (1, 2, 3, 4, None)
    ]
    current_rows = [
        {"leverage": n, "remainingtime_3": 2**60 + 1, "balance": 1.0} for n in (4, 9)
    ]
    current_rows += [{"leverage": n, "received_at": at(days=1)} for n in (1, 2, 3, 4)]
    report_df = build_drift_report(
        plays(spark, *baseline_rows), plays(spark, *current_rows)
    )
    first_day = START.date()
    second_day = at(days=1).date()
    assert_rows_equal(
        report_df.filter("field IN ('leverage', 'remainingtime_3', 'balance')"),
        [
            (first_day, "leverage", 20.0, 0.0, 0.75),
            (first_day, "remainingtime_3", 0.0, 0.0, 1.0),
            (first_day, "balance", 100.0, 0.0, None),
            (second_day, "leverage", 20.0, 0.0, 0.0),
            (second_day, "remainingtime_3", 0.0, 100.0, None),
            (second_day, "balance", 100.0, 100.0, None),
        ],
    )


def test_position_is_liquidated_at_first_price_exactly_at_threshold(spark):
    just_above_threshold = "89999999999999999991.000000000000000001"
    prices = {0: "99999999999999999990", 60_000: just_above_threshold, DAY_MS + 5: 0}
    prices |= {3 * DAY_MS: "89999999999999999991", 3 * DAY_MS + 60_000: 1}
    ticks_df = make_df(
        spark,
        "tick_store",
        [make_tick("A", trade_ms, price) for trade_ms, price in prices.items()],
    )
    assert_rows_equal(
        backtest_liquidations(ticks_df, leverages=[1, 10, 100]),
        [
            ("A", 1, 4, 0, 0, None),
            ("A", 10, 4, 3, 1, 3 * DAY_MS),
            ("A", 100, 4, 3, 2, 60_000),
        ],
    )
