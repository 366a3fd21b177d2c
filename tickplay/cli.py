"""Command-line interface: `python -m tickplay JOB --help`.

Every location is a path or URI accessible to Spark. Credentials come from the Spark
configuration or from `--kafka-option`; none are hardcoded.
"""

import argparse
import inspect
import logging
import signal
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickplay.folders import Folder
from tickplay.jobs import landing, markets, plays, report, ticks
from tickplay.operators.shaping import ensure_parallelism
from tickplay.plans.report import SNAPSHOTS
from tickplay.plans.ticks import GAME_MARKETS
from tickplay.queries.catalog import QUERIES
from tickplay.session import build_session, temporary_scratch
from tickplay.sinks import versioned
from tickplay.sinks.ledger import PARTITION_COLUMNS
from tickplay.sources import schemas
from tickplay.sources.market_documents import read_market_documents
from tickplay.sources.message_log import FolderLog, KafkaLog, MessageLog
from tickplay.sources.tables import read_parquet
from tickplay.streaming import alerts, boards, changes
from tickplay.streaming import plays as play_streams
from tickplay.streaming import ticks as tick_streams
from tickplay.streaming.runner import Pace

Job = Callable[[SparkSession, Namespace], None]


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _required_path_option(text: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": text}


_KEY_VALUE_OPTION = {
    "type": _setting,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}
_OPTIONS = {
    "plays": _required_path_option("folder of landed plays"),
    "posts": _required_path_option("folder in which raw posts arrive"),
    "frames": _required_path_option("folder in which ticker frames arrive"),
    "feed": _required_path_option("fetched market documents"),
    "markets": _required_path_option("the market table"),
    "store": _required_path_option("the price store"),
    "table": _required_path_option("the table that the job keeps"),
    "results": _required_path_option("folder for JSON snapshots"),
    "quarantine": _required_path_option("folder for unusable input"),
    "progress": _required_path_option("where the stream records how far it has come"),
    "data": _required_path_option("folder with one NAME.parquet per table"),
    "log": _required_path_option(
        "the message log: a folder, or for streams kafka://SERVERS/TOPIC"
    ),
    "partitions": {
        "type": int,
        "nargs": "+",
        "default": (),
        "help": "Kafka partitions to read",
    },
    "kafka-option": {**_KEY_VALUE_OPTION, "help": "passed on to the Kafka connector"},
    "interval": {
        "help": 'keep running, with a batch every "10 seconds"; else catch up and stop'
    },
    "batch-size": {"type": int, "help": "most files, or Kafka messages, per batch"},
    "allow": {
        "nargs": "+",
        "default": GAME_MARKETS,
        "metavar": "CODE",
        "help": "markets to keep",
    },
    "insert-only": {"action": "store_true", "help": "never replace a stored tick"},
    "seed": {"metavar": "PATH", "help": "Parquet rows to copy in before the first run"},
    "snapshots": {
        "nargs": "+",
        "choices": SNAPSHOTS,
        "default": SNAPSHOTS,
        "metavar": "NAME",
    },
    "audit": {
        "metavar": "PATH",
        "help": "folder to list skipped files in; else RESULTS/audit",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": (),
        "help": "UTC days to redo",
    },
    "documents": {
        "action": "store_true",
        "help": "the feed is JSON files, not a Parquet table",
    },
    "horizon": {
        "type": float,
        "default": 10,
        "help": "minutes for which a key is remembered",
    },
    "name": {
        "required": True,
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "output": {
        "metavar": "PATH",
        "help": "new folder for the rows as Parquet; else show some",
    },
    "master": {"help": "Spark master, if it is not set by spark-submit"},
    "conf": {**_KEY_VALUE_OPTION, "help": "Spark configuration"},
}
_STREAM_OPTIONS = ("progress", "interval", "batch-size")
_LOG_OPTIONS = ("log", "partitions", "kafka-option")
_JOBS: dict[Job, Sequence[str]] = {}


def _register_job(*options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand of the same name that accepts the given `_OPTIONS`."""

    def register(job: Job) -> Job:
        _JOBS[job] = (*options, "master", "conf")
        return job

    return register


@_register_job("plays", "results", "snapshots", "audit")
def publish_report(spark: SparkSession, args: Namespace) -> None:
    """Read all landed plays and overwrite the report's JSON snapshots."""
    snapshots = [SNAPSHOTS[name] for name in dict.fromkeys(args.snapshots)]
    report.publish_report(spark, args.plays, args.results, snapshots, args.audit)


@_register_job("plays", "table")
def compact_landing(spark: SparkSession, args: Namespace) -> None:
    """Compact newly landed files into a few large files per day, and audit every input file."""
    landing.compact_landing(spark, args.plays, args.table)
    landing.summarize_compaction(spark, args.table).orderBy("landing_day").show(1000)


@_register_job("posts", "plays", "quarantine", *_STREAM_OPTIONS)
def land_posts(spark: SparkSession, args: Namespace) -> None:
    """Land raw posts as typed, deduplicated plays."""
    paths = args.posts, args.plays, args.quarantine, args.progress
    play_streams.land_posts(spark, *paths, _build_trigger_config(args))


@_register_job("posts", "plays", "quarantine", "results", "progress", "seed")
def posts_to_report(spark: SparkSession, args: Namespace) -> None:
    """Land all available posts, then refresh the full report."""
    seed_df = (
        read_parquet(spark, args.seed, schemas.LANDED_PLAY_SCHEMA)
        if args.seed
        else None
    )
    paths = args.posts, args.plays, args.quarantine, args.results, args.progress
    play_streams.posts_to_report(spark, *paths, seed_df)


@_register_job("posts", "plays", "quarantine", "table", "progress", "seed")
def posts_to_profiles(spark: SparkSession, args: Namespace) -> None:
    """Land all available posts, then refresh typed plays, daily metrics and profiles."""
    seed_df = (
        read_parquet(spark, args.seed, schemas.LANDED_PLAY_SCHEMA)
        if args.seed
        else None
    )
    paths = args.posts, args.plays, args.quarantine, args.table, args.progress
    play_streams.posts_to_profiles(spark, *paths, seed_df)


@_register_job("plays", "results", *_STREAM_OPTIONS)
def live_report(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the eleven all-play snapshots as files land."""
    play_streams.update_report_incrementally(
        spark, args.plays, args.results, args.progress, _build_trigger_config(args)
    )


@_register_job("posts", "results", *_STREAM_OPTIONS)
def live_leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Maintain a leaderboard of the top 100 players from raw posts."""
    boards.track_leaderboard(
        spark, args.posts, args.results, args.progress, pace=_build_trigger_config(args)
    )


@_register_job("plays", "table", *_STREAM_OPTIONS)
def trending_coins(spark: SparkSession, args: Namespace) -> None:
    """Track the five most selected coins in each one-hour sliding window."""
    boards.track_trending_coins(
        spark, args.plays, args.table, args.progress, _build_trigger_config(args)
    )


@_register_job("posts", "frames", "table", *_STREAM_OPTIONS)
def coin_demand(spark: SparkSession, args: Namespace) -> None:
    """Track each coin's selections and trades in ten-minute windows."""
    boards.track_coin_demand(
        spark,
        args.posts,
        args.frames,
        args.table,
        args.progress,
        _build_trigger_config(args),
    )


@_register_job("plays", "table", "days")
def typed_plays(spark: SparkSession, args: Namespace) -> None:
    """Write deduplicated plays with their JSON parsed, partitioned by day."""
    plays.write_typed_plays(_plays(spark, args), args.table, args.days)


@_register_job("plays", "table", "days")
def daily_report(spark: SparkSession, args: Namespace) -> None:
    """Write the report's key metrics for each day."""
    plays.write_daily_report(_plays(spark, args), args.table, args.days)


@_register_job("plays", "table", "days")
def player_sketches(spark: SparkSession, args: Namespace) -> None:
    """Write a mergeable sketch of each day's players."""
    plays.write_player_sketches(_plays(spark, args), args.table, args.days)


@_register_job("plays", "table")
def player_profiles(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the player profiles table."""
    plays.write_player_profiles(_plays(spark, args), args.table)


@_register_job("frames", *_LOG_OPTIONS, *_STREAM_OPTIONS)
def publish_ticks(spark: SparkSession, args: Namespace) -> None:
    """Publish every ticker frame to the message log."""
    tick_streams.publish_frames(
        spark,
        args.frames,
        _open_message_log(args),
        args.progress,
        _build_trigger_config(args),
    )


@_register_job(*_LOG_OPTIONS, "store", "quarantine", "seed", *_STREAM_OPTIONS)
def insert_ticks(spark: SparkSession, args: Namespace) -> None:
    """Insert ticks for all markets into the store (first write wins per key)."""
    _seed_store(spark, args)
    paths = args.store, args.quarantine, args.progress
    tick_streams.insert_ticks(
        spark, _open_message_log(args), *paths, _build_trigger_config(args)
    )


@_register_job(*_LOG_OPTIONS, "store", "quarantine", "allow", "seed", *_STREAM_OPTIONS)
def upsert_ticks(spark: SparkSession, args: Namespace) -> None:
    """Upsert ticks for the allowed markets into the store (last write wins per key)."""
    _seed_store(spark, args)
    paths = args.store, args.quarantine, args.progress
    tick_streams.upsert_ticks(
        spark, _open_message_log(args), *paths, args.allow, _build_trigger_config(args)
    )


@_register_job(
    *_LOG_OPTIONS, "store", "table", "quarantine", "allow", "seed", *_STREAM_OPTIONS
)
def store_changes(spark: SparkSession, args: Namespace) -> None:
    """Upsert ticks for the allowed markets into the store, and maintain a change feed table."""
    _seed_store(spark, args)
    paths = args.store, args.table, args.quarantine, args.progress
    changes.publish_store_changes(
        spark, _open_message_log(args), *paths, args.allow, _build_trigger_config(args)
    )


@_register_job(
    "frames", *_LOG_OPTIONS, "store", "quarantine", "allow", "progress", "batch-size"
)
def feed_to_store(spark: SparkSession, args: Namespace) -> None:
    """Publish all available frames, then consume them into the store."""
    paths = args.store, args.quarantine, args.progress
    tick_streams.ingest_feed_to_store(
        spark, args.frames, _open_message_log(args), *paths, args.allow, args.batch_size
    )


@_register_job(*_LOG_OPTIONS, "table", *_STREAM_OPTIONS)
def live_quotes(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest quote for each market."""
    tick_streams.track_quotes(
        spark,
        _open_message_log(args),
        args.table,
        args.progress,
        _build_trigger_config(args),
    )


@_register_job(*_LOG_OPTIONS, "table", "quarantine", *_STREAM_OPTIONS)
def live_candles(spark: SparkSession, args: Namespace) -> None:
    """Maintain one-minute candles, correcting them for late and overwritten ticks."""
    paths = args.table, args.quarantine, args.progress
    tick_streams.track_candles(
        spark, _open_message_log(args), *paths, _build_trigger_config(args)
    )


@_register_job(*_LOG_OPTIONS, "markets", "table", "quarantine", *_STREAM_OPTIONS)
def route_ticks(spark: SparkSession, args: Namespace) -> None:
    """Route ticks into partitions for clear, warned and unknown markets."""
    read_markets = markets.open_market_table(spark, args.markets).existing().read
    paths = args.table, args.quarantine, args.progress
    tick_streams.route_by_market(
        spark,
        _open_message_log(args),
        read_markets,
        *paths,
        _build_trigger_config(args),
    )


@_register_job(*_LOG_OPTIONS, "table", "horizon", *_STREAM_OPTIONS)
def drop_repeats(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate ticks within a time horizon, using bounded state."""
    paths = (args.table, args.progress)
    horizon = timedelta(minutes=args.horizon)
    tick_streams.deduplicate_recent_ticks(
        spark, _open_message_log(args), *paths, horizon, _build_trigger_config(args)
    )


@_register_job("frames", "table", *_STREAM_OPTIONS)
def jump_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert for every price jump of over two percent."""
    alerts.raise_jump_alerts(
        spark, args.frames, args.table, args.progress, _build_trigger_config(args)
    )


@_register_job("log", "store", "quarantine", "insert-only", "seed")
def fold_log(spark: SparkSession, args: Namespace) -> None:
    """Merge an entire log folder into the store in one batch, and show change counts per day."""
    _seed_store(spark, args)
    messages_df = ensure_parallelism(
        read_parquet(spark, args.log, schemas.MESSAGE_SCHEMA)
    )
    ticks.write_dead_letters(messages_df, args.quarantine)
    merge_stats_df = ticks.merge_log_into_store(
        messages_df, ticks.open_store(spark, args.store), not args.insert_only
    )
    merge_stats_df.filter("inserted + updated > 0").orderBy("trade_day").show(1000)


@_register_job("store")
def compact_store(spark: SparkSession, args: Namespace) -> None:
    """Compact the hourly partitions a killed consumer left unmerged, so reads avoid a shuffle."""
    ticks.open_store(spark, args.store).existing().settle()


@_register_job("store", "markets", "results")
def quote_board(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the JSON snapshot of each market's latest stored tick."""
    markets_df = markets.open_market_table(spark, args.markets).existing().read()
    ticks.publish_quote_board(_read_stored_ticks(spark, args), markets_df, args.results)


@_register_job("store", "table")
def candles(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the table of minute, hour and day candles."""
    ticks.write_candles(_read_stored_ticks(spark, args), args.table)


@_register_job("feed", "documents", "markets", "quarantine", "seed")
def upsert_markets(spark: SparkSession, args: Namespace) -> None:
    """Upsert markets from fetched documents into the market table."""
    if args.seed:
        seed_df = read_parquet(spark, args.seed, schemas.MARKET_SCHEMA)
        markets.open_market_table(spark, args.markets).seed(seed_df)
    markets.upsert_markets(_read_feed(spark, args), args.markets, args.quarantine)


@_register_job("feed", "documents", "table")
def market_history(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the history table (SCD Type 2) of market names and flags."""
    markets.write_market_history(_read_feed(spark, args), args.table)


@_register_job("name", "data", "output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the library's queries on a folder of tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


@_register_job("table", "output")
def read_table(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current rows of any table maintained by a job."""
    store = ticks.open_store(spark, args.table)
    if store.version().schema == store.schema.jsonValue():
        _write_or_show(store.read(), args)
    elif Folder(spark, args.table).exists("data"):
        _write_or_show(versioned.read_versioned_table(spark, args.table), args)
    else:
        _write_or_show(spark.read.parquet(args.table).drop(*PARTITION_COLUMNS), args)


@_register_job("store", "output")
def read_store(spark: SparkSession, args: Namespace) -> None:
    """Show or export the price store, with its latest upserts applied."""
    _write_or_show(_read_stored_ticks(spark, args), args)


@_register_job("table")
def unused_paths(spark: SparkSession, args: Namespace) -> None:
    """List the paths referenced only by earlier table versions, so they can be expired."""
    for path in versioned.list_unreferenced_paths(spark, args.table):
        print(path)


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments; the result's `job` attribute is the function to run."""
    parser = argparse.ArgumentParser(prog="tickplay", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOBS.items():
        help_text = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser.parse_args(argv)


def main() -> None:
    args = parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickplay").setLevel(logging.INFO)
    spark = build_session(f"tickplay {args.job.__name__}", args.master, dict(args.conf))
    # Raise KeyboardInterrupt on either signal, so a running stream writes its final batch.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, signal.default_int_handler)
    with spark, temporary_scratch(spark):
        args.job(spark, args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _build_trigger_config(args: Namespace) -> Pace:
    return Pace(args.interval, args.batch_size)


def _plays(spark: SparkSession, args: Namespace) -> DataFrame:
    return plays.read_landed_plays(spark, args.plays)


def _read_stored_ticks(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        ticks.open_store(spark, args.store)
        .existing()
        .read()
        .select(schemas.TICK_SCHEMA.names)
    )


def _open_message_log(args: Namespace) -> MessageLog:
    if not args.log.startswith("kafka://"):
        return FolderLog(args.log)
    servers, _, topic = args.log.removeprefix("kafka://").partition("/")
    return KafkaLog(servers, topic, args.partitions, options=dict(args.kafka_option))


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.documents:
        return read_market_documents(spark, args.feed)
    return ensure_parallelism(read_parquet(spark, args.feed, schemas.FETCH_SCHEMA))


def _seed_store(spark: SparkSession, args: Namespace) -> None:
    if args.seed:
        ticks.seed_store(
            read_parquet(spark, args.seed, schemas.TICK_SCHEMA), args.store
        )
