"""Run each CLI command from its arguments and verify its output."""

import shlex

import pytest

from tests.comparing import assert_rows_equal, run_sql
from tickplay import cli
from tickplay.queries import markets_sql, prices_sql, report_sql, streams_sql
from tickplay.queries.shared_sql import LANDED_AND_POSTED_PLAYS_CTES
from tickplay.sinks.versioned import read_versioned_table

_PLAYS_PER_DAY_SQL = f"WITH {LANDED_AND_POSTED_PLAYS_CTES} SELECT play_day, count(*) plays FROM parsed GROUP BY 1"

# Each entry pairs a command sequence ({d} is the data directory, {o} the output directory) with
# either a glob for the expected output files or SQL for the rows expected in {o}/rows.
SCRIPTS = (
    {
        "prices": (
            """publish-ticks --frames {d}/ticker_feed.parquet --log {o}/log --progress {o}/p1
        upsert-ticks --log {o}/log --store {o}/store --quarantine {o}/q --progress {o}/p2
        feed-to-store --frames {d}/ticker_feed.parquet --log {o}/log --store {o}/store \
            --quarantine {o}/q --progress {o}/p3
        compact-store --store {o}/store
        unused-paths --table {o}/store
        read-store --store {o}/store --output {o}/rows""",
            streams_sql.TICK_FEED_TO_STORE,
        ),
        "first_wins": (
            """insert-ticks --log {d}/tick_messages.parquet --store {o}/store --quarantine {o}/q \
            --progress {o}/p --seed {d}/tick_store.parquet --batch-size 1
        fold-log --log {d}/tick_messages.parquet --store {o}/store --quarantine {o}/q --insert-only
        read-table --table {o}/store --output {o}/rows""",
            streams_sql.TICK_FIRST_WINS_STREAM,
        ),
        "markets": (
            """upsert-markets --feed {d}/market_feed.parquet --markets {o}/markets --quarantine {o}/q \
            --seed {d}/market_codes.parquet
        route-ticks --log {d}/tick_messages.parquet --markets {o}/markets --table {o}/routes \
            --quarantine {o}/dead --progress {o}/p
        fold-log --log {d}/tick_messages.parquet --store {o}/store --quarantine {o}/dead
        quote-board --store {o}/store --markets {o}/markets --results {o}/results
        read-table --table {o}/markets --output {o}/rows""",
            markets_sql.MARKET_UPSERT,
        ),
        "candles": (
            """upsert-ticks --log {d}/tick_messages.parquet --store {o}/store --quarantine {o}/q \
            --progress {o}/p --seed {d}/tick_store.parquet --allow NONE
        candles --store {o}/store --table {o}/candles
        read-table --table {o}/candles --output {o}/rows""",
            prices_sql.PRICE_CANDLES,
        ),
        "history": (
            """market-history --feed {d}/market_feed.parquet --table {o}/t
        read-table --table {o}/t --output {o}/rows""",
            markets_sql.MARKET_HISTORY,
        ),
        "query": (
            "query --name coin_ratio --data {d} --output {o}/rows",
            report_sql.COIN_RATIO,
        ),
        "report": (
            """land-posts --posts {d}/play_posts.parquet --plays {o}/plays --quarantine {o}/q \
            --progress {o}/p
        publish-report --plays {o}/plays --results {o}/r --snapshots avg_balance --audit {o}/s""",
            "r/avg_balance.json",
        ),
        "posts_to_report": (
            """posts-to-report --posts {d}/play_posts.parquet --plays {o}/plays --quarantine {o}/q \
            --results {o}/r --progress {o}/p --seed {d}/game_plays.parquet""",
            "r/top_10_percent_coin_ratio.json",
        ),
        "live_report": (
            "live-report --plays {d}/game_plays.parquet --results {o}/r --progress {o}/p",
            "r/coin_ratio.json",
        ),
        "live_leaderboard": (
            "live-leaderboard --posts {d}/play_posts.parquet --results {o}/r --progress {o}/p",
            "r/live_leaderboard.json",
        ),
        "trending_coins": (
            """trending-coins --plays {d}/game_plays.parquet --table {o}/t --progress {o}/p
        read-table --table {o}/t --output {o}/rows""",
            streams_sql.TRENDING_COINS_STREAM,
        ),
        "coin_demand": (
            """coin-demand --posts {d}/play_posts.parquet --frames {d}/ticker_feed.parquet \
            --table {o}/t --progress {o}/p --batch-size 1
        read-table --table {o}/t --output {o}/rows""",
            "rows/*.parquet",
        ),
        "live_quotes": (
            """live-quotes --log {d}/tick_messages.parquet --table {o}/t --progress {o}/p
        read-table --table {o}/t --output {o}/rows""",
            streams_sql.LATEST_QUOTES_STREAM,
        ),
        "live_candles": (
            """live-candles --log {d}/tick_messages.parquet --table {o}/t --quarantine {o}/q \
            --progress {o}/p --batch-size 1
        read-table --table {o}/t --output {o}/rows""",
            streams_sql.PRICE_CANDLES_STREAM,
        ),
        "drop_repeats": (
            """drop-repeats --log {d}/tick_messages.parquet --table {o}/t --horizon 30 --progress {o}/p
        read-table --table {o}/t --output {o}/rows""",
            "t/day=*/hour=*/span=*/*.parquet",
        ),
        "jump_alerts": (
            """jump-alerts --frames {d}/ticker_feed.parquet --table {o}/t --progress {o}/p
        read-table --table {o}/t --output {o}/rows""",
            streams_sql.PRICE_JUMP_ALERTS_STREAM,
        ),
        "store_changes": (
            """store-changes --log {d}/tick_messages.parquet --store {o}/store --table {o}/t \
            --quarantine {o}/q --progress {o}/p --seed {d}/tick_store.parquet
        read-table --table {o}/t --output {o}/rows""",
            streams_sql.TICK_STORE_CHANGES_STREAM,
        ),
        "posts_to_profiles": (
            """posts-to-profiles --posts {d}/play_posts.parquet --plays {o}/plays --quarantine {o}/q \
            --table {o}/t --progress {o}/p --seed {d}/game_plays.parquet
        read-table --table {o}/t/daily_report --output {o}/rows""",
            _PLAYS_PER_DAY_SQL,
        ),
        "compact_landing": (
            """compact-landing --plays {d}/game_plays.parquet --table {o}/t
        read-table --table {o}/t/plays --output {o}/rows""",
            "SELECT * EXCLUDE (play_id, received_at) FROM game_plays",
        ),
        "landed_posts": (
            """posts-to-report --posts {d}/play_posts.parquet --plays {o}/plays --quarantine {o}/q \
            --results {o}/r --progress {o}/p --seed {d}/game_plays.parquet
        typed-plays --plays {o}/plays --table {o}/typed
        player-profiles --plays {o}/plays --table {o}/profiles
        trending-coins --plays {o}/plays --table {o}/trends --progress {o}/p2
        daily-report --plays {o}/plays --table {o}/t
        read-table --table {o}/t --output {o}/rows""",
            _PLAYS_PER_DAY_SQL,
        ),
        "player_profiles": (
            "player-profiles --plays {d}/game_plays.parquet --table {o}/t",
            "t/data/*/*.json",
        ),
    }
    | {
        job: (
            job + " --plays {d}/game_plays.parquet --table {o}/t --days 2025-03-13",
            "t/data/*/play_day=2025-03-13/*.parquet",
        )
        for job in ("typed-plays", "daily-report", "player-sketches")
    }
)


@pytest.fixture(scope="module")
def outputs(spark, awkward_dir, tmp_path_factory, side_by_side):
    root = tmp_path_factory.mktemp("commands")

    def run_script(name):
        for line in SCRIPTS[name][0].splitlines():
            args = cli.parse_args(
                shlex.split(line.format(d=awkward_dir, o=root / name))
            )
            args.job(spark, args)
        return root / name

    return side_by_side(run_script)


@pytest.mark.parametrize("name", SCRIPTS)
def test_commands_write_expected_outputs(spark, awkward_dir, outputs, name):
    output_dir = outputs[name].result()
    sql_or_glob = SCRIPTS[name][1]
    if "SELECT" in sql_or_glob:
        expected = run_sql(awkward_dir, sql_or_glob)
        assert_rows_equal(
            spark.read.parquet(f"{output_dir}/rows").select(expected.column_names),
            expected,
        )
    else:
        assert any(file.stat().st_size for file in output_dir.glob(sql_or_glob))
    if name == "landed_posts":
        _assert_each_play_counts_once(spark, awkward_dir, output_dir)


def _assert_each_play_counts_once(spark, data_dir, output_dir):
    """Assert that no play is dropped or double-counted.

    Post IDs collide with the IDs of earlier plays, and many plays match on most columns.
    """
    expected = run_sql(
        data_dir,
        f"WITH {LANDED_AND_POSTED_PLAYS_CTES} SELECT is_posted, play_id FROM parsed",
    )
    assert_rows_equal(
        read_versioned_table(spark, f"{output_dir}/typed").select(
            expected.column_names
        ),
        expected,
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/trends/seen").select(expected.column_names),
        expected,
    )
    expected_profiles = run_sql(data_dir, streams_sql.PLAY_POSTS_TO_PROFILES)
    assert_rows_equal(
        read_versioned_table(spark, f"{output_dir}/profiles"), expected_profiles
    )


def test_missing_store_path_raises_and_writes_nothing(spark, tmp_path):
    args = cli.parse_args(
        ["candles", "--store", f"{tmp_path}/typo", "--table", f"{tmp_path}/candles"]
    )
    with pytest.raises(FileNotFoundError):
        args.job(spark, args)
    assert not any(tmp_path.iterdir())
