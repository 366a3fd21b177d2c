"""Tests for stream execution and for side effects beyond each stream's main output table."""

import json
import os
import threading
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_rows_equal, read_folder_contents
from tests.made_up import (
    START,
    START_MS,
    at,
    make_df,
    make_landing_files,
    message,
    to_parquet_bytes,
    payload,
    make_tick,
    append_parquet_file,
    write_folder,
)
from tickplay.jobs.report import publish_report, read_report, read_skipped_files
from tickplay.jobs.ticks import open_dead_letters, open_store, seed_store
from tickplay.plans.report import ALL_PLAY_REPORT
from tickplay.sinks.versioned import VersionedTable, read_versioned_table
from tickplay.sources.message_log import FolderLog, KafkaLog
from tickplay.sources.schemas import PLAY_SCHEMA
from tickplay.streaming import alerts, boards, changes, plays, runner, ticks
from tickplay.streaming.runner import Pace, run_stream


@pytest.fixture
def log(tmp_path):
    return FolderLog(str(tmp_path / "log"))


@pytest.fixture
def deliver(tmp_path):
    """Return a function that appends one file of messages to the log."""
    return lambda *messages: append_parquet_file(
        tmp_path / "log", "tick_messages", list(messages)
    )


@pytest.fixture
def places(tmp_path):
    """Return a job's table, quarantine and checkpoint paths."""
    return [str(tmp_path / name) for name in ("table", "quarantine", "progress")]


def priced(offset, price, code="KRW-BTC", when=START_MS, **message_kwargs):
    return message(offset, payload(make_tick(code, when, price)), **message_kwargs)


def offsets(df):
    return sorted(row.msg_offset for row in df.collect())


def test_batch_size_is_limited_and_files_are_read_once(spark, log, deliver, tmp_path):
    batches = []

    def process_available():
        stream = log.stream(spark, batch_size=2)
        run_stream(
            stream,
            lambda batch_df, _: batches.append(offsets(batch_df)),
            f"{tmp_path}/p",
            Pace(),
        )

    for offset in range(3):
        deliver(message(offset, None))
    process_available()
    deliver(message(3, None))
    os.utime(max((tmp_path / "log").iterdir()), (1e9, 1e9))
    process_available()
    assert list(map(len, batches)) == [2, 1, 1]
    assert sorted(sum(batches, [])) == [0, 1, 2, 3]


def test_failing_batch_is_attempted_three_times_and_never_skipped(
    spark, log, deliver, tmp_path, monkeypatch
):
    attempts, backoff_delays = [], []
    monkeypatch.setattr(runner, "time", SimpleNamespace(sleep=backoff_delays.append))

    def write_batch(batch_df, batch_id):
        attempts.append((batch_id, *offsets(batch_df)))
        if len(attempts) < 5:
            raise OSError("the store is down")

    deliver(message(7, None))
    with pytest.raises(StreamingQueryException, match="the store is down"):
        run_stream(log.stream(spark), write_batch, f"{tmp_path}/progress", Pace())
    assert (len(attempts), backoff_delays) == (3, [2, 4])
    run_stream(log.stream(spark), write_batch, f"{tmp_path}/progress", Pace())
    assert len(attempts) == 5
    assert len(set(attempts)) == 1


def test_interrupted_stream_drains_pending_input(
    spark, log, deliver, tmp_path, monkeypatch
):
    written_offsets = set()
    batch_written = threading.Event()

    def write_batch(batch_df, _):
        written_offsets.update(offsets(batch_df))
        batch_written.set()

    def interrupt(_):
        assert batch_written.wait(60)
        deliver(message(2, None))
        raise KeyboardInterrupt

    monkeypatch.setattr(runner, "time", SimpleNamespace(sleep=interrupt))
    deliver(message(1, None))
    run_stream(
        log.stream(spark),
        write_batch,
        f"{tmp_path}/progress",
        Pace(interval="24 hours"),
    )
    assert written_offsets == {1, 2}


def test_upsert_consumer_counts_per_partition_and_quarantines_invalid_messages(
    spark, log, deliver, places
):
    deliver(priced(0, 1, "A"), priced(1, 2, "A"), priced(2, 3, "B"), message(3, "{"))
    deliver(priced(0, 4, "A", START_MS + 1, partition=5))
    assert ticks.upsert_ticks(spark, log, *places, allow_list=["A"]) == {0: 2, 5: 1}
    assert_rows_equal(
        open_store(spark, places[0]).read().select("trade_price"), [(2,), (4,)]
    )
    assert_rows_equal(
        open_dead_letters(spark, places[1]).read(),
        [(0, 3, at(seconds=3), "not_an_object", "{")],
    )


def test_insert_and_upsert_consumers_can_alternate_on_one_store(
    spark, log, deliver, places
):
    deliver(priced(5, 1, "A"), priced(6, 2, "A"), priced(7, 3, "B"))
    ticks.insert_ticks(spark, log, *places)
    deliver(priced(2, 4, "B"), priced(1, 5, "B"))
    ticks.upsert_ticks(spark, log, *places, allow_list=["B"])
    deliver(priced(0, 6, "B"), priced(8, 7, "B"))
    ticks.insert_ticks(spark, log, *places)
    stored_df = open_store(spark, places[0]).read()
    assert_rows_equal(stored_df.select("code", "trade_price"), [("A", 1), ("B", 4)])


def test_feed_ingestion_consumes_kafka_from_earliest_offset(places, monkeypatch):
    consumed_logs = []
    monkeypatch.setattr(ticks, "publish_frames", lambda *_: None)
    monkeypatch.setattr(
        ticks, "upsert_ticks", lambda _, log, *args: consumed_logs.append(log)
    )
    ticks.ingest_feed_to_store(
        None, "frames", KafkaLog("broker:9092", "ticks"), *places
    )
    assert consumed_logs[0].consumer_options()["startingOffsets"] == "earliest"


def test_deduplication_state_persists_across_restarts_within_horizon(
    spark, log, deliver, places
):
    table_path, _, checkpoint_path = places
    deliver(priced(0, 1, minutes=0))
    ticks.deduplicate_recent_ticks(spark, log, table_path, checkpoint_path)
    deliver(priced(1, 2, minutes=10), priced(2, 3, "LAGGING", days=-3))
    ticks.deduplicate_recent_ticks(spark, log, table_path, checkpoint_path)
    deliver(priced(3, 4, minutes=11))
    ticks.deduplicate_recent_ticks(spark, log, table_path, checkpoint_path)
    assert offsets(ticks.open_deduplicated_ticks(spark, table_path).read()) == [0, 2, 3]


def test_candles_exclude_overwritten_prices(spark, log, deliver, places):
    deliver(
        priced(0, 9),
        priced(1, 5, when=START_MS + 1),
        priced(2, 7, when=START_MS + 60_000),
    )
    ticks.track_candles(spark, log, *places)
    deliver(priced(3, 4), priced(4, 0, when=START_MS + 60_000))
    ticks.track_candles(spark, log, *places)
    prices = map(Decimal, (4, 5, 4, 5))
    assert_rows_equal(
        ticks.read_live_candles(spark, places[0]), [("KRW-BTC", START, *prices, 2)]
    )


def test_routing_partitions_by_route_using_current_market_table(
    spark, log, deliver, places
):
    market = {"market": "KRW-BTC", "market_warning": None}

    def read_markets():
        return make_df(spark, "market_codes", [market])

    deliver(priced(0, 1), priced(1, 1, "krw-btc"))
    ticks.route_by_market(spark, log, read_markets, *places)
    market["market_warning"] = True
    deliver(priced(0, 1), priced(2, 1))
    ticks.route_by_market(spark, log, read_markets, *places)
    for route, offset in (("clear", 0), ("unknown", 1), ("warned", 2)):
        assert offsets(spark.read.parquet(f"{places[0]}/route={route}")) == [offset]


def test_late_frames_raise_update_and_retract_alerts(spark, tmp_path, places):
    table_path, _, checkpoint_path = places

    def process_trades(*trades):
        common_fields = {"code": "KRW-BTC", "stream_type": "REALTIME"}
        rows = [
            {
                "frame_id": frame_id,
                "received_at": at(hours=frame_id),
                "trade_price": price,
                **common_fields,
            }
            for frame_id, price in trades
        ]
        append_parquet_file(tmp_path / "frames", "ticker_feed", rows)
        alerts.raise_jump_alerts(
            spark, str(tmp_path / "frames"), table_path, checkpoint_path
        )
        return (
            alerts.open_alerts(spark, table_path)
            .read()
            .select("frame_id", "previous_price")
        )

    assert_rows_equal(
        process_trades((2, 100.0), (30, 103.0), (40, 110.0)), [(30, 100.0), (40, 103.0)]
    )
    assert_rows_equal(process_trades((15, 101.5)), [(40, 103.0)])
    assert_rows_equal(
        process_trades((1, 500.0), (35, 104.0), (50, 90.0)),
        [(2, 500.0), (40, 104.0), (50, 110.0)],
    )


def test_change_feed_stays_consistent_with_store_across_batches(
    spark, log, deliver, places, tmp_path
):
    store_path = places[0]
    feed_path = str(tmp_path / "feed")
    open_store(spark, store_path).seed(
        make_df(spark, "tick_store", [make_tick("KRW-BTC", START_MS, 5)])
    )

    def process_messages(*messages):
        deliver(*messages)
        changes.publish_store_changes(spark, log, store_path, feed_path, *places[1:])
        columns = "msg_offset", "operation", "revision", "old_price", "trade_price"
        return changes.open_change_feed(spark, feed_path).read().select(*columns)

    first_df = process_messages(
        priced(0, 5), priced(2, 6), priced(3, 7, "KRW-ETH"), priced(4, 8, "OTHER")
    )
    assert_rows_equal(first_df, [(2, "update", 1, 5, 6), (3, "insert", 1, None, 7)])
    second_df = process_messages(
        priced(0, 5), priced(1, 9), priced(5, 6), priced(6, 7, "KRW-ETH")
    )
    assert_rows_equal(
        second_df,
        [(1, "update", 1, 5, 9), (2, "update", 2, 9, 6), (3, "insert", 1, None, 7)],
    )
    stored_df = read_versioned_table(spark, store_path).select("code", "trade_price")
    assert_rows_equal(stored_df, [("KRW-BTC", 6), ("KRW-ETH", 7)])


@pytest.mark.parametrize("layout", ["trade_day", "trade_hour"])
def test_change_feed_computes_affected_partitions_once_per_batch(
    spark, log, deliver, places, tmp_path, monkeypatch, layout
):
    store_path = places[0]
    feed_path = str(tmp_path / "feed")
    later_ms = START_MS + 50 * 3_600_000
    seed_df = make_df(
        spark,
        "tick_store",
        [make_tick("KRW-BTC", trade_ms, 5) for trade_ms in (1, 2, START_MS)],
    )
    if layout == "trade_day":
        seed_store(seed_df, store_path)
    else:
        open_store(spark, store_path).seed(seed_df)
    original_parts_of = VersionedTable.parts_of
    calls = []

    def spy_parts_of(table, df):
        calls.append(table)
        return original_parts_of(table, df)

    monkeypatch.setattr(VersionedTable, "parts_of", spy_parts_of)
    # Synthetic edge cases: a redelivery, a corrupt trade timestamp and a message without a payload.
    edge_cases = priced(0, 6), priced(1, 7, when=1), message(2, None)
    deliver(priced(0, 6), *edge_cases, priced(3, 8, when=later_ms))
    changes.publish_store_changes(spark, log, store_path, feed_path, *places[1:])

    changes_df = (
        changes.open_change_feed(spark, feed_path)
        .read()
        .select("msg_offset", "old_price")
    )
    assert_rows_equal(changes_df, [(0, 5), (1, 5), (3, None)])
    stored_df = read_versioned_table(spark, store_path).select(
        "trade_timestamp", "trade_price"
    )
    assert_rows_equal(stored_df, [(1, 7), (2, 5), (START_MS, 6), (later_ms, 8)])
    assert offsets(open_dead_letters(spark, places[1]).read()) == [2]
    assert open_store(spark, store_path).part_column == layout
    assert len(calls) == 1


def test_live_report_validates_files_like_batch_report(spark, tmp_path, places):
    live_path, batch_path, checkpoint_path = places
    files = [
        *make_landing_files().items(),
        ("ok/_hidden", to_parquet_bytes(balance=[4.5])),
    ]
    for new_files in (files[4:7], files[:4] + files[7:]):
        landing_path = write_folder(tmp_path / "landing", dict(new_files))
        plays.update_report_incrementally(
            spark, landing_path, live_path, checkpoint_path, Pace(batch_size=4)
        )
        assert (tmp_path / "table/avg_balance.json").exists() == (len(new_files) > 3)
    publish_report(spark, landing_path, batch_path, ALL_PLAY_REPORT)
    live_df, batch_df = (
        read_report(spark, path, ALL_PLAY_REPORT) for path in (live_path, batch_path)
    )
    assert_rows_equal(live_df, batch_df)
    assert_rows_equal(
        live_df.filter("snapshot = 'avg_balance'").select("value"), [(2.5,)]
    )
    assert_rows_equal(
        *(
            read_skipped_files(spark, f"{path}/audit")
            for path in (live_path, batch_path)
        )
    )


def test_small_batch_of_frames_is_published_as_one_file(spark, log, tmp_path):
    for batch in range(2):
        rows = [
            {"frame_id": 50 * batch + n, "received_at": at(seconds=n)}
            for n in range(50)
        ]
        append_parquet_file(tmp_path / "frames", "ticker_feed", rows)
    ticks.publish_frames(
        spark, f"{tmp_path}/frames", log, f"{tmp_path}/p", Pace(batch_size=1)
    )
    assert len(read_folder_contents(tmp_path / "log")) == 2
    assert offsets(log.read(spark)) == list(range(100))


def test_valid_posts_are_landed_and_invalid_posts_are_quarantined_raw(
    spark, tmp_path, places
):
    landing_path, quarantine_path, _ = places
    # Synthetic post bodies, three of them deliberately invalid.
    bodies = ['{"userName": "ann", "leverage": 5}', "{}", '{"userName": "b', "[]", None]
    rows = [
        {"post_id": n, "received_at": START, "body": body}
        for n, body in enumerate(bodies)
    ]
    append_parquet_file(tmp_path / "posts", "play_posts", rows * 2)
    plays.land_posts(spark, str(tmp_path / "posts"), *places)

    landed_df = spark.read.parquet(landing_path, recursiveFileLookup=True)
    assert landed_df.columns == ["post_id", "received_at", *PLAY_SCHEMA.names]
    assert_rows_equal(
        landed_df.select("post_id", "userName", "leverage"),
        [(0, "ann", 5), (1, None, None)],
    )
    assert_rows_equal(
        plays.open_rejected_posts(spark, quarantine_path)
        .read()
        .select("body", "reason"),
        [
            ('{"userName": "b', "not_an_object"),
            ("[]", "not_an_object"),
            (None, "empty_body"),
        ],
    )


def test_leaderboard_counts_plays_from_before_player_was_ranked(
    spark, tmp_path, places
):
    results_path, _, checkpoint_path = places

    def process_posts(*entries):
        rows = [
            {
                "post_id": post_id,
                "received_at": START,
                "body": json.dumps({"userName": user, "balance": balance}),
            }
            for post_id, user, balance in entries
        ]
        append_parquet_file(tmp_path / "posts", "play_posts", rows)
        boards.track_leaderboard(
            spark, str(tmp_path / "posts"), results_path, checkpoint_path, size=2
        )
        return boards.read_leaderboard(spark, results_path)

    leaderboard_df = process_posts((1, "ann", 30), (2, "bob", 20), (3, "eve", 10))
    assert_rows_equal(leaderboard_df, [(1, "ann", 1, 30.0, 1), (2, "bob", 2, 20.0, 1)])
    leaderboard_df = process_posts((3, "eve", 10), (4, "eve", 25))
    assert_rows_equal(leaderboard_df, [(1, "ann", 1, 30.0, 1), (2, "eve", 4, 25.0, 2)])
