"""Player-level analytics.

Usernames are free text and heavily skewed: shared names such as "guest" account for a large share
of all plays. Plays are therefore always pre-aggregated or bucketed by time before being
partitioned by username.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickplay.functions.numbers import finite_or_null, is_finite, percent
from tickplay.functions.times import MINUTE_MS, period_index, to_utc_date
from tickplay.operators.bursts import time_slice_id
from tickplay.operators.picking import first_per_key, top_n_per_group
from tickplay.operators.sequences import with_lag
from tickplay.plans.plays import (
    STARTING_BALANCE,
    coin_set,
    filter_named_plays,
    get_play_key_columns,
    deduplicate_plays,
    used_hint,
)

LEADERBOARD_SIZE = 100
SESSION_GAP_MS = 30 * MINUTE_MS
# 2^14 registers: about 8 KB per day, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def leaderboard_order(id_column: str) -> list[Column]:
    """Return the leaderboard sort order: highest balance first, with ties going to the earlier play."""
    return [-F.col("balance"), F.col("received_at"), F.col(id_column)]


def with_previous_play(
    plays: DataFrame,
    columns: Sequence[Column | str],
    recalled: Sequence[str],
    depth: int = 1,
) -> DataFrame:
    """Select `columns` from deduplicated plays that have a username, and add a `previous` struct.

    `previous` holds the `recalled` columns of the player's prior play, or null for their first.
    """
    named_plays = filter_named_plays(plays)
    order = ("received_at", "play_id")
    deduplicated = deduplicate_plays(named_plays, "username", "received_at", *columns)
    return with_lag(
        deduplicated,
        ["username"],
        order,
        time_slice_id(named_plays, *order),
        recalled,
        depth,
    )


def profiles(plays: DataFrame) -> DataFrame:
    """Build one profile per player: activity, balances, and most frequent leverage and coin.

    If the input has an `is_posted` column, `new_plays` counts the posted plays.
    """
    key_columns = get_play_key_columns(plays)
    count_flags = {"new_plays": "is_posted"} if "is_posted" in key_columns else {}
    count_flags["hint_plays"] = "hinted"
    deduplicated = deduplicate_plays(
        filter_named_plays(plays),
        "username",
        "received_at",
        "coins",
        "leverage",
        finite_or_null("balance").alias("balance"),
        (used_hint(1) | used_hint(2)).alias("hinted"),
    )
    finished_play = F.when(
        F.col("balance").isNotNull(), F.struct("received_at", *key_columns, "balance")
    )
    by_leverage = deduplicated.groupBy("username", "leverage").agg(
        F.count("*").alias("plays"),
        *(F.count_if(flag).alias(name) for name, flag in count_flags.items()),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("balance").alias("balances"),
        F.sum("balance").alias("sum"),
        F.max("balance").alias("best_balance"),
        F.max(finished_play).alias("last_finish"),
    )
    leverage_sort_key = F.when(
        F.col("leverage").isNotNull(), F.struct(-F.col("plays"), "leverage")
    )
    player_stats = by_leverage.groupBy("username").agg(
        F.sum("plays").alias("plays"),
        *(F.sum(name).alias(name) for name in count_flags),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.try_divide(F.sum("sum"), F.sum("balances")).alias("avg_balance"),
        F.max("best_balance").alias("best_balance"),
        F.max("last_finish")["balance"].alias("last_balance"),
        F.min(leverage_sort_key)["leverage"].alias("usual_leverage"),
    )

    holdings = deduplicated.withColumn("coin", F.explode(coin_set()))
    favourite = F.min(F.struct(-F.col("count"), "coin"))["coin"].alias("favourite_coin")
    favourites = (
        holdings.groupBy("username", "coin").count().groupBy("username").agg(favourite)
    )
    return player_stats.join(favourites, "username", "left")


def daily_leaderboard(plays: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top `size` players per day, ranked by their best play of that day."""
    entries = (
        filter_named_plays(plays)
        .filter(is_finite("balance"))
        .select(
            to_utc_date("received_at").alias("play_day"),
            "username",
            "play_id",
            "received_at",
            "balance",
        )
    )
    best_plays = first_per_key(
        entries, ["play_day", "username"], leaderboard_order("play_id")
    )
    leaderboard = top_n_per_group(
        best_plays, ["play_day"], leaderboard_order("play_id"), size
    )
    return leaderboard.select("play_day", "position", "username", "play_id", "balance")


def sessions(plays: DataFrame, pause_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessionize each player's plays, starting a new session after a gap longer than `pause_ms`.

    Such a gap cannot occur within a time bucket of that length, so plays are pre-aggregated per
    bucket. The window then sorts only the buckets: at most 48 per player and day by default.
    """
    deduplicated = deduplicate_plays(
        filter_named_plays(plays),
        "username",
        "received_at",
        finite_or_null("balance").alias("balance"),
    )
    buckets = deduplicated.groupBy(
        "username", period_index("received_at", pause_ms)
    ).agg(
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
        F.count("*").alias("plays"),
        F.max("balance").alias("best_balance"),
    )
    player_window = Window.partitionBy("username").orderBy("started_at")
    gap_us = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(player_window)
    )
    flagged = buckets.withColumn(
        "begins", F.coalesce(gap_us > pause_ms * 1000, F.lit(True))
    )
    sessionized = flagged.withColumn(
        "session_no", F.count_if("begins").over(player_window)
    )
    return sessionized.groupBy("username", "session_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("plays").alias("plays"),
        F.max("best_balance").alias("best_balance"),
    )


def compute_retention(plays: DataFrame) -> DataFrame:
    """Compute N-day retention for each daily cohort of new players."""
    active = (
        filter_named_plays(plays)
        .select("username", to_utc_date("received_at").alias("day"))
        .distinct()
    )
    cohorts = active.withColumn(
        "cohort_day", F.min("day").over(Window.partitionBy("username"))
    )
    retained = cohorts.groupBy(
        "cohort_day", F.datediff("day", "cohort_day").alias("days_later")
    ).agg(F.count("*").alias("players"))
    cohort_size = F.first("players").over(
        Window.partitionBy("cohort_day").orderBy("days_later")
    )
    with_cohort_size = retained.withColumn("cohort_size", cohort_size)
    return with_cohort_size.withColumn(
        "ratio", percent(F.col("players"), F.col("cohort_size"))
    )


def leverage_transitions(plays: DataFrame) -> DataFrame:
    """Count leverage transitions between consecutive plays, by prior outcome (gain, loss or even)."""
    valid_plays = filter_named_plays(plays).filter(
        F.col("leverage").isNotNull() & is_finite("balance")
    )
    pnl_sign = F.signum(F.col("balance") - STARTING_BALANCE).cast("int").alias("result")
    transitions = with_previous_play(
        valid_plays, ["leverage", pnl_sign], recalled=["leverage", "result"]
    )
    counts = (
        transitions.filter(F.col("previous").isNotNull())
        .groupBy(
            F.lit(["loss", "even", "gain"])[F.col("previous.result") + 1].alias(
                "outcome"
            ),
            F.col("previous.leverage").alias("from_leverage"),
            F.col("leverage").alias("to_leverage"),
        )
        .agg(F.count("*").alias("moves"))
    )
    total_transitions = F.sum("moves").over(
        Window.partitionBy("outcome", "from_leverage")
    )
    return counts.withColumn("ratio", percent(F.col("moves"), total_transitions))


def build_daily_sketches(plays: DataFrame) -> DataFrame:
    """Build a compact HyperLogLog `sketch` of each day's players, mergeable across days."""
    # Hash first so that empty usernames are counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("username"), _HLL_LG_CONFIG_K)
    by_day = filter_named_plays(plays).groupBy(
        to_utc_date("received_at").alias("play_day")
    )
    return by_day.agg(sketch.alias("sketch"))


def estimate_active_players(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct players for each day.

    The input has one row per calendar day, so an unpartitioned window is cheap.
    """
    day_window = Window.orderBy(F.unix_date("play_day"))

    def estimate_since(start_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(day_window.rangeBetween(start_offset, 0))
        )

    return sketches.select(
        "play_day",
        estimate_since(0).alias("daily_players"),
        estimate_since(-6).alias("weekly_players"),
        estimate_since(Window.unboundedPreceding).alias("total_players"),
    )


def find_frequent_players(plays: DataFrame, one_in: int = 200) -> DataFrame:
    """Return exact counts for heavy hitters: usernames on at least 1 / `one_in` of named rows.

    The first pass keeps `one_in` Misra-Gries counters per task, which guarantees no false
    negatives. The second pass counts only those candidates, which bounds the usernames held per
    task and avoids shuffling the raw rows.
    """
    usernames = filter_named_plays(plays).select("username")
    candidates = usernames.freqItems(["username"], 1 / (one_in + 1)).select(
        F.explode("username_freqItems").alias("candidate")
    )
    joined = usernames.join(
        F.broadcast(candidates), F.col("username") == F.col("candidate"), "left"
    )
    counts = joined.groupBy(F.col("candidate").alias("username")).agg(
        F.count("*").alias("plays")
    )
    with_total = counts.withColumn(
        "total_plays", F.sum("plays").over(Window.partitionBy())
    )
    return filter_named_plays(with_total).filter(
        F.col("plays") * one_in >= F.col("total_plays")
    )
