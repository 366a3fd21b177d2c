"""Test that batch jobs are safe to rerun, either in full or for individual days."""

import json
import os
from datetime import date

import pytest

from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.made_up import START, START_MS, at, make_df, plays, make_tick, write_folder
from tickplay.functions.times import HOUR_MS
from tickplay.jobs import markets, ticks
from tickplay.jobs.plays import (
    write_daily_report,
    write_player_profiles,
    write_player_sketches,
    write_typed_plays,
)
from tickplay.plans.markets import detect_table_drift
from tickplay.plans.players import estimate_active_players
from tickplay.sources.market_documents import read_market_documents
from tickplay.sources.tables import read_table, read_tables

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (12, 13, 14))


def listing(**english_names):
    """Build a synthetic JSON market list from English names keyed by market code."""
    records = [
        {"market": m, "korean_name": None, "english_name": n}
        for m, n in english_names.items()
    ]
    return json.dumps(records)


def make_plays_on_days(spark, *days):
    return plays(spark, *({"received_at": at(days=day)} for day in days))


def test_typed_plays_overwrite_only_partitions_in_input(spark, tmp_path):
    write_typed_plays(make_plays_on_days(spark, 0, 1, 1), str(tmp_path))
    stored_df = write_typed_plays(make_plays_on_days(spark, 1), str(tmp_path))
    assert_rows_equal(stored_df.groupBy("play_day").count(), [(FIRST, 1), (SECOND, 1)])


def test_backfill_overwrites_only_requested_days(spark, tmp_path):
    write_daily_report(make_plays_on_days(spark, 0, 1, 2), str(tmp_path))
    stored_df = write_daily_report(
        make_plays_on_days(spark, 0, 0, 1, 1), str(tmp_path), [SECOND, THIRD]
    )
    assert_rows_equal(stored_df.select("play_day", "plays"), [(FIRST, 1), (SECOND, 2)])


def test_daily_sketches_are_built_incrementally(spark, tmp_path):
    for day, names in ((0, ["ann", ""]), (6, ["ann", "Ann", None]), (7, ["bob"])):
        plays_df = plays(
            spark, *({"username": name, "received_at": at(days=day)} for name in names)
        )
        sketches_df = write_player_sketches(plays_df, str(tmp_path))
    assert_rows_equal(
        estimate_active_players(sketches_df).drop("play_day"),
        [(2, 2, 2), (2, 3, 3), (1, 3, 4)],
    )


def test_profiles_are_overwritten_as_json_lines(spark, tmp_path):
    write_player_profiles(plays(spark, {"username": "ann"}), str(tmp_path))
    stored_df = write_player_profiles(plays(spark, {"username": "bob"}), str(tmp_path))
    (line,) = spark.read.text(stored_df.inputFiles()).collect()
    assert json.loads(line.value).items() >= {"username": "bob", "plays": 1}.items()


def test_rerun_does_not_duplicate_dead_letters(spark, awkward_dir, tmp_path):
    messages_df = read_table(spark, awkward_dir, "tick_messages")
    dead_letters = to_sorted_rows(ticks.write_dead_letters(messages_df, str(tmp_path)))
    assert dead_letters
    assert_rows_equal(
        ticks.write_dead_letters(messages_df, str(tmp_path)), dead_letters
    )


@pytest.mark.parametrize("overwrite", [False, True])
def test_merge_log_into_store_is_idempotent(spark, awkward_dir, tmp_path, overwrite):
    messages_df, seed_df = read_tables(
        spark, awkward_dir, "tick_messages", "tick_store"
    )
    store = ticks.open_store(spark, str(tmp_path))
    store.seed(seed_df)

    def run_merge():
        metrics_df = ticks.merge_log_into_store(messages_df, store, overwrite)
        return metrics_df.groupBy().sum("inserted", "updated").first()

    inserted, updated = run_merge()
    assert inserted > 0
    assert (updated > 0) == overwrite
    assert run_merge() == (0, 0)


def test_stale_or_duplicate_fetches_do_not_overwrite_newer_markets(spark, tmp_path):
    def upsert(*fetches):
        rows = [
            {"fetch_id": n, "fetched_at": at(hours=n), "body": body}
            for n, body in fetches
        ]
        feed_df = make_df(spark, "market_feed", rows)
        markets_df = markets.upsert_markets(
            feed_df, f"{tmp_path}/table", f"{tmp_path}/unusable"
        )
        return markets_df.select("market", "english_name")

    assert_rows_equal(upsert((2, listing(A="new")), (3, "{}")), [("A", "new")])
    assert_rows_equal(
        upsert((1, listing(A="old", B=None)), (3, "{}")), [("A", "new"), ("B", None)]
    )
    assert_rows_equal(
        markets.open_rejected_fetches(spark, f"{tmp_path}/unusable").read(),
        [(3, at(hours=3), "not an array of objects")],
    )


def test_market_documents_use_file_mtime_as_fetch_time(spark, tmp_path):
    body = listing(A="코인").replace(", ", ",\n")
    write_folder(tmp_path, {"march/list.json": body.encode()})
    os.utime(tmp_path / "march/list.json", (0, START.timestamp()))
    assert_rows_equal(
        read_market_documents(spark, str(tmp_path)).drop("fetch_id"), [(START, body)]
    )


@pytest.mark.parametrize("fetches", [50, 500])
def test_drift_detection_skips_any_number_of_invalid_fetches(spark, fetches):
    rows = [{"fetch_id": fetch_id, "fetched_at": START} for fetch_id in range(fetches)]
    rows[1]["body"] = listing(A="Coin")
    markets_df = make_df(spark, "market_codes", [{"market": "B"}])
    drift_df = detect_table_drift(make_df(spark, "market_feed", rows), markets_df)
    assert_rows_equal(drift_df, [("A", "new", [], 1), ("B", "delisted", [], 1)])


def test_null_play_id_raises_instead_of_being_deduplicated(spark, tmp_path):
    with pytest.raises(Exception, match="a play has no play_id"):
        write_daily_report(plays(spark, {"play_id": None}), str(tmp_path))


@pytest.mark.parametrize(
    "per_file, parts", [(1, ["2025031200", "2025031207"]), (2, ["20250312"])]
)
def test_store_partition_granularity_depends_on_seed_density(
    spark, tmp_path, monkeypatch, per_file, parts
):
    monkeypatch.setattr(ticks, "TICKS_PER_FILE", per_file)
    seed_df = make_df(
        spark,
        "tick_store",
        [make_tick("A", START_MS + hour * HOUR_MS, 1) for hour in (0, 7)],
    )
    ticks.seed_store(seed_df, str(tmp_path))
    store = ticks.open_store(spark, str(tmp_path))
    assert sorted(store.version().layout) == sorted(store.parts_of(seed_df)) == parts
