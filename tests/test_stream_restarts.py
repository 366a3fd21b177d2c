"""Stream results must not depend on micro-batch boundaries or on where a failure occurred.

Each stream receives its shuffled rows in two increments. In every batch, a failure is injected
right after the first rename into each output, which leaves some outputs complete, one partially
written and the checkpoint uncommitted. The stream is then restarted until it succeeds.
"""

import threading

import pytest

from tests.comparing import assert_rows_equal, run_sql
from tests.made_up import generate_edge_case_tables, append_parquet_file
from tickplay.folders import Folder
from tickplay.queries import streams, streams_sql
from tickplay.queries.shared_sql import DECODED_MESSAGES_CTES
from tickplay.streaming.runner import CATCH_UP

STREAMED_TABLES = {
    "tick_store_changes_stream": ["tick_messages"],
    "play_posts_to_profiles": ["play_posts"],
    "trending_coins_stream": ["game_plays"],
    "play_posts_to_report": ["play_posts"],
    "price_candles_stream": ["tick_messages"],
    "live_leaderboard_stream": ["play_posts"],
    "tick_feed_to_store": ["ticker_feed"],
    "play_report_stream": ["game_plays"],
    "coin_demand_price_stream": ["play_posts", "ticker_feed"],
    "play_landing_stream": ["play_posts"],
    "tick_first_wins_stream": ["tick_messages"],
    "tick_last_wins_stream": ["tick_messages"],
    "tick_market_routing_stream": ["tick_messages"],
    "tick_dedup_horizon_stream": ["tick_messages"],
    "price_jump_alerts_stream": ["ticker_feed"],
    "latest_quotes_stream": ["tick_messages"],
    "tick_publish_stream": ["ticker_feed"],
}
STOP_MESSAGE = "stopped by the test"


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory, side_by_side):
    root = tmp_path_factory.mktemp("restarts")
    thread_state = threading.local()
    failure_points = set()

    def inject_failure_after(rename):
        def rename_and_fail(folder, source, target):
            rename(folder, source, target)
            failure_point = folder.path, spark.sparkContext.getLocalProperty(
                "streaming.sql.batchId"
            )
            if failure_point not in failure_points:
                failure_points.add(failure_point)
                raise OSError(STOP_MESSAGE)

        return rename_and_fail

    def restart_until_done(name):
        while True:
            try:
                return getattr(streams, name)(spark, str(root / name)).toArrow()
            except Exception as error:
                if STOP_MESSAGE not in str(error):
                    raise
                thread_state.restarts += 1

    def run(name):
        thread_state.folder, thread_state.restarts = str(root / name / "outputs"), 0
        tables = generate_edge_case_tables()
        for table in tables.keys() - STREAMED_TABLES[name]:
            append_parquet_file(root / name / f"{table}.parquet", table, tables[table])
        for is_second_half in (False, True):
            for table in STREAMED_TABLES[name]:
                midpoint = len(tables[table]) // 2
                rows = (
                    tables[table][midpoint:]
                    if is_second_half
                    else tables[table][:midpoint]
                )
                append_parquet_file(root / name / f"{table}.parquet", table, rows)
            result = restart_until_done(name)
        return result, root / name, thread_state.restarts

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(streams, "scratch_folder", lambda *_: thread_state.folder)
        patch.setitem(vars(CATCH_UP), "attempts", 1)
        patch.setattr(Folder, "move_new", inject_failure_after(Folder.move_new))
        patch.setattr(Folder, "move_over", inject_failure_after(Folder.move_over))
        return side_by_side(run)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_result_is_independent_of_restarts_and_batch_boundaries(outcomes, name):
    result, data_dir, restarts = outcomes[name].result()
    assert restarts >= 2
    if name == "tick_publish_stream":
        frames = run_sql(
            data_dir, "SELECT frame_id, code, trade_timestamp FROM ticker_feed"
        )
        assert_rows_equal(result.select(frames.column_names), frames)
    elif name == "tick_dedup_horizon_stream":
        _assert_deduplicated(result.to_pylist(), data_dir)
    else:
        assert_rows_equal(result, run_sql(data_dir, getattr(streams_sql, name.upper())))


def _assert_deduplicated(output_rows, data_dir):
    ticks = run_sql(
        data_dir, f"WITH {DECODED_MESSAGES_CTES} SELECT * FROM ticks"
    ).to_pylist()
    ticks_by_partition_offset = {
        (row["partition_id"], row["msg_offset"]): row for row in ticks
    }
    timestamps_by_key = {(row["code"], row["trade_timestamp"]): [] for row in ticks}
    for row in output_rows:
        source = ticks_by_partition_offset.pop((row["partition_id"], row["msg_offset"]))
        assert row.items() <= source.items()
        timestamps_by_key[row["code"], row["trade_timestamp"]].append(
            source["logged_at"].timestamp()
        )
    for timestamps in map(sorted, timestamps_by_key.values()):
        assert timestamps
        assert all(
            later - earlier > 600 for earlier, later in zip(timestamps, timestamps[1:])
        )
