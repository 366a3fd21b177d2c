"""Score usernames for signals of bot activity or forged submissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickplay.functions.times import SECOND_MS
from tickplay.plans.players import with_previous_play
from tickplay.plans.plays import (
    MAX_LEVERAGE,
    PAGES,
    ROUND_SECONDS,
    SELL_COLUMNS,
    STARTING_BALANCE,
    sell,
)
from tickplay.session import materialize

SIGNALS = ("overlapping", "clockwork", "replayed", "invalid", "implausible")

_REGULAR_INTERVAL_TOLERANCE_MS = 250
_MAX_PLAYER_WEIGHT = 100
# No market moves by more than this fraction within one round.
_MAX_PRICE_MOVE = 0.1


def compute_suspicion_scores(
    plays: DataFrame, score_threshold: float = 12.0
) -> DataFrame:
    """Count each player's plays that trigger each signal, and score how unlikely the counts are.

    - `overlapping`: the play ended less than one round after the player's previous play.
    - `clockwork`: the interval since the previous play is within 250 ms of the preceding interval.
    - `replayed`: its coins, page times and sells are identical to those of the previous play.
    - `invalid`: it has a leverage, page time or sell time that the front end cannot produce.
    - `implausible`: its balance is negative, NaN, or beyond what its leverage allows.

    Legitimate players trigger each signal occasionally. `score` sums the log-likelihood ratio of
    the player's rate against the baseline rate, over the signals where it exceeds the baseline.
    The probability of one signal scoring s by chance is below e^-s. Usernames shared by many
    people also score high, and are equally unsuitable for a leaderboard.
    """
    counts = (
        _with_signals(plays)
        .groupBy("username")
        .agg(
            F.count("*").alias("plays"),
            *(F.count_if(signal).alias(signal) for signal in SIGNALS),
        )
    )
    counts = materialize(counts, "player-signs")
    baseline_rates = counts.agg(*map(_baseline_rate, SIGNALS)).first()
    scores = {
        signal: _log_likelihood_ratio(signal, rate or 0.5)
        for signal, rate in zip(SIGNALS, baseline_rates)
    }
    top_signal = F.greatest(
        *(
            F.struct(scores[signal].alias("score"), F.lit(signal).alias("sign"))
            for signal in SIGNALS
        )
    )
    return counts.withColumn("score", sum(scores.values())).withColumns(
        {
            "main_sign": F.when(F.col("score") > 0, top_signal["sign"]),
            "suspicious": F.col("score") >= score_threshold,
        }
    )


def _with_signals(plays: DataFrame) -> DataFrame:
    page_times = [F.col(f"remainingtime_{page}") for page in PAGES]
    timer_values = [*page_times, *(sell(name)["time"] for name in SELL_COLUMNS)]
    # Check the range as a distance from the round's midpoint, so each sell is parsed only once.
    out_of_range = [
        F.abs(value - ROUND_SECONDS / 2) > ROUND_SECONDS / 2 for value in timer_values
    ]
    is_valid_leverage = F.col("leverage").between(1, MAX_LEVERAGE)
    max_return = (
        F.when(is_valid_leverage, F.col("leverage")).otherwise(MAX_LEVERAGE)
        * _MAX_PRICE_MOVE
    )
    balance = F.col("balance")
    moves_hash = F.when(
        F.col("coins").isNotNull(), F.xxhash64("coins", *page_times, *SELL_COLUMNS)
    )
    columns = (
        moves_hash.alias("moves"),
        F.greatest(~is_valid_leverage, *out_of_range).alias("invalid"),
        ((balance < 0) | (F.abs(balance / STARTING_BALANCE - 1) > max_return)).alias(
            "implausible"
        ),
    )
    current_ms, prev_ms, prev_2_ms = (
        F.unix_millis(f"{prefix}received_at")
        for prefix in ("", "previous.", "previous_2.")
    )
    return with_previous_play(
        plays, columns, ["received_at", "moves"], depth=2
    ).withColumns(
        {
            "overlapping": current_ms - prev_ms < ROUND_SECONDS * SECOND_MS,
            "clockwork": F.abs((current_ms - prev_ms) - (prev_ms - prev_2_ms))
            <= _REGULAR_INTERVAL_TOLERANCE_MS,
            "replayed": F.col("moves") == F.col("previous.moves"),
        }
    )


def _baseline_rate(sign: str) -> Column:
    """Return a signal's smoothed rate, capping weights so shared usernames cannot dominate it."""
    weight = F.least("plays", F.lit(_MAX_PLAYER_WEIGHT))
    return (F.sum(F.col(sign) / F.col("plays") * weight) + 1) / (F.sum(weight) + 2)


def _log_likelihood_ratio(sign: str, baseline_rate: float) -> Column:
    hits, plays = F.col(sign), F.col("plays")
    player_rate = hits / plays
    miss_term = F.coalesce(
        (plays - hits) * F.log((1 - player_rate) / (1 - baseline_rate)), F.lit(0.0)
    )
    log_ratio = hits * F.log(player_rate / baseline_rate) + miss_term
    return F.when(player_rate > baseline_rate, log_ratio).otherwise(0.0)
