"""Live dashboards that count each play exactly once, despite duplicate or late delivery.

A watermark would drop late plays, and deduplicating without one would keep every ID in the state
store indefinitely. Instead, a deduplication table identifies the new plays in each batch, and
their partial aggregates are merged into a keyed table under the batch ID. Play IDs are committed
last, so a replayed batch either finds its aggregates missing and the same plays still new, or is
skipped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

from tickplay.functions.numbers import is_finite
from tickplay.functions.times import partition_hour
from tickplay.operators.picking import top_n_per_group
from tickplay.operators.shaping import cached, ensure_parallelism
from tickplay.plans.frames import FRAME_ORDER, filter_live_trades
from tickplay.plans.players import LEADERBOARD_SIZE, leaderboard_order
from tickplay.plans.plays import coin_set, assign_play_identity, filter_named_plays
from tickplay.plans.posts import get_accepted_plays, decode_posts
from tickplay.sinks.keyed import KeyedTable
from tickplay.sinks.ledger import AppendOnlyTable
from tickplay.sinks.snapshots import publish_snapshot, read_snapshots
from tickplay.sinks.versioned import VersionedTable
from tickplay.sources.schemas import (
    DOUBLE,
    FLAG,
    FRAME_SCHEMA,
    INSTANT,
    LANDED_OR_POSTED_PLAY_SCHEMA,
    LONG,
    POST_SCHEMA,
    TEXT,
    build_schema,
)
from tickplay.sources.tables import stream_parquet
from tickplay.streaming.runner import CATCH_UP, Pace, run_stream

LEADERBOARD_SNAPSHOT = "live_leaderboard"
TRENDING_SIZE = 5
PLAYER_BUCKETS = 64

_LEADERBOARD_SCHEMA = build_schema(
    position=IntegerType(), username=TEXT, post_id=LONG, balance=DOUBLE, plays=LONG
)
_PLAYER_SCHEMA = build_schema(
    username=TEXT, plays=LONG, balance=DOUBLE, received_at=INSTANT, post_id=LONG
)
_WINDOW_COUNT_SCHEMA = build_schema(window_start=INSTANT, coin=TEXT, plays=LONG)
_TREND_SCHEMA = build_schema(
    window_start=INSTANT, position=IntegerType(), coin=TEXT, plays=LONG
)
_LAST_TRADE_SCHEMA = build_schema(
    received_at=INSTANT, frame_id=LONG, trade_price=DOUBLE
)
_DEMAND_SCHEMA = build_schema(
    _WINDOW_COUNT_SCHEMA, trades=LONG, last_trade=_LAST_TRADE_SCHEMA
)


def read_leaderboard(spark: SparkSession, results_dir: str) -> DataFrame:
    """Read the latest leaderboard snapshot published by `track_leaderboard`."""
    return read_snapshots(
        spark, results_dir, [LEADERBOARD_SNAPSHOT], _LEADERBOARD_SCHEMA
    )


def track_leaderboard(
    spark: SparkSession,
    source_path: str,
    results_dir: str,
    checkpoint_dir: str,
    size: int = LEADERBOARD_SIZE,
    pace: Pace = CATCH_UP,
) -> None:
    """Publish the top players by highest balance after each micro-batch of raw posts.

    A player's highest balance never decreases, so the next leaderboard can only contain current
    leaders and players from the batch. Totals are looked up only for players who both qualify and
    appear in the batch, reading only their buckets of the player table.
    """
    dedup_table = _open_dedup_table(spark, f"{checkpoint_dir}/seen", post_id=LONG)
    bucket = F.pmod(F.xxhash64("username"), F.lit(PLAYER_BUCKETS))
    players_table = KeyedTable(
        spark,
        f"{checkpoint_dir}/players",
        _PLAYER_SCHEMA,
        _aggregate_player_totals,
        "bucket",
        bucket,
        ["username"],
    )
    leaders_table = VersionedTable(spark, f"{checkpoint_dir}/leaders", _PLAYER_SCHEMA)

    def get_top_players(totals: DataFrame) -> DataFrame:
        return top_n_per_group(totals, [], leaderboard_order("post_id"), size)

    def update_leaders(entries: DataFrame) -> None:
        with cached(
            get_top_players(
                _aggregate_player_totals(leaders_table.read().union(entries))
            )
        ) as leaderboard:
            # Safe to broadcast: the leaderboard has at most `size` rows.
            leader_entries = entries.join(
                F.broadcast(leaderboard), "username", "left_semi"
            )
            active_leaders = (
                leader_entries.select("username", bucket.cast("string"))
                .distinct()
                .collect()
            )
            is_active = F.col("username").isin(
                [username for username, _ in active_leaders]
            )
            updated_totals = players_table.read(
                {bucket_id for _, bucket_id in active_leaders},
                lambda rows: rows.filter(is_active),
            )
            leaders_table.replace(
                leaderboard.filter(~is_active)
                .select(_PLAYER_SCHEMA.names)
                .unionByName(updated_totals)
            )

    def process_batch(posts: DataFrame, batch_id: str) -> None:
        valid_plays = filter_named_plays(_extract_plays(posts)).filter(
            is_finite("balance")
        )
        entries = valid_plays.withColumn("plays", F.lit(1).cast("bigint")).select(
            _PLAYER_SCHEMA.names
        )
        with cached(entries):
            with dedup_table.admitting(entries) as new_entries:
                players_table.upsert(new_entries, batch_id)
            update_leaders(entries)
        leaderboard = get_top_players(leaders_table.read()).select(
            _LEADERBOARD_SCHEMA.names
        )
        publish_snapshot(leaderboard, results_dir, LEADERBOARD_SNAPSHOT)

    posts = stream_parquet(spark, source_path, POST_SCHEMA, pace.batch_size)
    run_stream(posts, process_batch, f"{checkpoint_dir}/stream", pace)
    players_table.settle()


def read_trending_coins(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current per-window coin rankings maintained by `track_trending_coins`."""
    return _open_trends(spark, table_path).read()


def track_trending_coins(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_dir: str,
    pace: Pace = CATCH_UP,
) -> None:
    """Maintain the five most selected coins per one-hour window, sliding every 15 minutes."""
    dedup_table = _open_dedup_table(
        spark, f"{table_path}/seen", is_posted=FLAG, play_id=LONG
    )
    counts_table = KeyedTable(
        spark,
        f"{table_path}/counts",
        _WINDOW_COUNT_SCHEMA,
        _aggregate_window_counts,
        "hour",
        _hour_partition(),
    )
    trends_table = _open_trends(spark, table_path)

    def assign_sliding_windows(rows: DataFrame) -> DataFrame:
        windowed_df = rows.withColumn(
            "window", F.window("received_at", "1 hour", "15 minutes")
        )
        return windowed_df.withColumn("window_start", F.col("window.start"))

    def process_batch(plays: DataFrame, batch_id: str) -> None:
        quarter_hour = F.window("received_at", "15 minutes")["start"].alias(
            "received_at"
        )
        with dedup_table.admitting(plays) as new_plays:
            grouped_selections = new_plays.withColumn(
                "coin", F.explode(coin_set())
            ).groupBy(quarter_hour, "coin")
            counts_table.merge(
                assign_sliding_windows(
                    grouped_selections.agg(F.count("*").alias("plays"))
                ),
                batch_id,
            )
        hour_partitions = counts_table.parts_of(
            assign_sliding_windows(plays.select(quarter_hour).distinct())
        )
        order_by = [F.desc("plays"), "coin"]
        top_coins = top_n_per_group(
            counts_table.read(hour_partitions),
            ["window_start"],
            order_by,
            TRENDING_SIZE,
        )
        trends_table.replace_parts(top_coins, hour_partitions)

    plays = assign_play_identity(
        stream_parquet(
            spark, source_path, LANDED_OR_POSTED_PLAY_SCHEMA, pace.batch_size
        )
    )
    run_stream(
        plays.select(*dedup_table.schema.names, "coins"),
        process_batch,
        checkpoint_dir,
        pace,
    )


def read_coin_demand(spark: SparkSession, table_path: str) -> DataFrame:
    """Read each window's selected coins and their trading activity from `track_coin_demand`."""
    demand_df = _open_demand(spark, table_path).read().filter(F.col("plays") > 0)
    return demand_df.withColumn("last_price", F.col("last_trade.trade_price")).drop(
        "last_trade"
    )


def track_coin_demand(
    spark: SparkSession,
    post_source_path: str,
    frame_source_path: str,
    table_path: str,
    checkpoint_dir: str,
    pace: Pace = CATCH_UP,
) -> None:
    """Join the clickstream with the ticker stream by coin and ten-minute window.

    Both streams aggregate into the same row of one table, so neither blocks the other and either
    can be arbitrarily late. A single checkpoint covers both streams.
    """
    dedup_table = _open_dedup_table(spark, f"{table_path}/seen", post_id=LONG)
    demand_table = _open_demand(spark, table_path)
    window_start = F.window("received_at", "10 minutes")["start"].alias("window_start")

    def process_batch(events: DataFrame, batch_id: str) -> None:
        trades = filter_live_trades(events).select(
            window_start,
            F.col("code").alias("coin"),
            F.lit(0).alias("plays"),
            F.lit(1).alias("trades"),
            F.struct(*FRAME_ORDER, "trade_price").alias("last_trade"),
        )
        posts = events.filter(F.col("post_id").isNotNull())
        plays = _extract_plays(posts).select("post_id", "received_at", "coins")
        with cached(plays), dedup_table.admitting(plays) as new_plays:
            selections = new_plays.withColumn("coin", F.explode(coin_set())).select(
                window_start, "coin", F.lit(1).alias("plays"), F.lit(0).alias("trades")
            )
            demand_table.merge(
                trades.unionByName(selections, allowMissingColumns=True), batch_id
            )

    frames = stream_parquet(spark, frame_source_path, FRAME_SCHEMA, pace.batch_size)
    events = stream_parquet(
        spark, post_source_path, POST_SCHEMA, pace.batch_size
    ).unionByName(
        frames.select(*FRAME_ORDER, "code", "trade_price", "stream_type"),
        allowMissingColumns=True,
    )
    run_stream(events, process_batch, checkpoint_dir, pace)


def _extract_plays(posts: DataFrame) -> DataFrame:
    return get_accepted_plays(decode_posts(ensure_parallelism(posts)))


def _open_dedup_table(
    spark: SparkSession, path: str, **key_columns: DataType
) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark,
        path,
        build_schema(**key_columns, received_at=INSTANT),
        list(key_columns),
        "received_at",
    )


def _open_trends(spark: SparkSession, table_path: str) -> VersionedTable:
    return VersionedTable(spark, table_path, _TREND_SCHEMA, "hour", _hour_partition())


def _open_demand(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(
        spark, table_path, _DEMAND_SCHEMA, _aggregate_demand, "hour", _hour_partition()
    )


def _hour_partition() -> Column:
    return partition_hour(F.unix_millis("window_start"))


def _aggregate_player_totals(rows: DataFrame) -> DataFrame:
    best_play = F.min_by(
        F.struct("balance", "received_at", "post_id"),
        F.struct(*leaderboard_order("post_id")),
    )
    totals = rows.groupBy("username").agg(
        F.sum("plays").alias("plays"), best_play.alias("best")
    )
    return totals.select("username", "plays", "best.*")


def _aggregate_window_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "coin").agg(F.sum("plays").alias("plays"))


def _aggregate_demand(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "coin").agg(
        F.sum("plays").alias("plays"),
        F.sum("trades").alias("trades"),
        F.max("last_trade").alias("last_trade"),
    )
