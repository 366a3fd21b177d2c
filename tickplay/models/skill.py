"""Player skill ratings that control for market conditions."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickplay.functions.numbers import is_finite
from tickplay.functions.times import HOUR_MS, period_index
from tickplay.operators.vectors import sum_over_batches, unnest
from tickplay.plans.plays import filter_named_plays, deduplicate_plays
from tickplay.session import materialize

_MAX_ITERATIONS = 500


def compute_skill_ratings(
    plays: DataFrame, penalty: float = 5.0, tolerance: float = 1e-10
) -> DataFrame:
    """Rate each player as the mean balance plus their own effect in a two-way ridge model.

    A balance is modelled as mean + player effect + hour effect. Given the hour effects, each
    player effect has a closed form, so the player effects, whose number grows with the data, are
    eliminated on the executors. The reduced system has one equation per calendar hour and is solved
    by conjugate gradients, with one pass over the per-player aggregates per iteration.
    """
    players = materialize(_aggregate_by_player(plays), "player-hours")
    hour_weight = F.col("count") / (F.col("plays") + penalty)
    hourly_stats = (
        players.select("plays", "total", F.inline("hours"))
        .groupBy("hour")
        .agg(
            F.sum("count"),
            F.sum("sum"),
            F.sum(F.col("count") - hour_weight * F.col("plays")),
            F.sum(F.col("sum") - hour_weight * F.col("total")),
            F.sum(F.col("count") * (1 - hour_weight)),
        )
        .toArrow()
        .sort_by("hour")
    )
    hours, counts, sums, net_counts, net_sums, diagonal = (
        c.to_numpy() for c in hourly_stats.columns
    )
    mean = float(sums.sum() / max(counts.sum(), 1))

    def matvec(hour_effects: np.ndarray) -> np.ndarray:
        def compute_player_correction(batch: pa.RecordBatch) -> np.ndarray:
            player_idx, hour, count = unnest(batch["hours"], "hour", "count")
            effect_sums = _sum_hour_effects(batch["hours"], hours, hour_effects)
            shrunk_means = effect_sums / (batch["plays"].to_numpy() + penalty)
            return np.bincount(
                hours.searchsorted(hour), count * shrunk_means[player_idx], len(hours)
            )

        summaries = players.select("plays", "hours")
        correction = sum_over_batches(summaries, compute_player_correction, hours.shape)
        return (counts + penalty) * hour_effects - correction

    rhs = net_sums - mean * net_counts
    hour_effects = _solve_conjugate_gradient(matvec, rhs, diagonal + penalty, tolerance)

    @F.arrow_udf("double")
    def total_hour_effect(player_hours: pa.Array) -> pa.Array:
        return pa.array(_sum_hour_effects(player_hours, hours, hour_effects))

    skill = (F.col("total") - mean * F.col("plays") - total_hour_effect("hours")) / (
        F.col("plays") + penalty
    )
    return players.select("username", "plays", (mean + skill).alias("rating"))


def _aggregate_by_player(plays: DataFrame) -> DataFrame:
    """Return each player's count and sum of balances, overall and per calendar hour played."""
    hour = period_index("received_at", HOUR_MS).alias("hour")
    finished_plays = filter_named_plays(plays).filter(is_finite("balance"))
    player_hours = deduplicate_plays(
        finished_plays, "username", hour, "balance"
    ).groupBy("username", "hour")
    player_hours = player_hours.agg(
        F.count("*").alias("count"), F.sum("balance").alias("sum")
    )
    return player_hours.groupBy("username").agg(
        F.sum("count").alias("plays"),
        F.sum("sum").alias("total"),
        F.collect_list(F.struct("hour", "count", "sum")).alias("hours"),
    )


def _sum_hour_effects(
    player_hours: pa.ListArray, hours: np.ndarray, hour_effects: np.ndarray
) -> np.ndarray:
    """Sum the hour effects over each player's plays."""
    player_idx, hour, count = unnest(player_hours, "hour", "count")
    return np.bincount(
        player_idx, count * hour_effects[hours.searchsorted(hour)], len(player_hours)
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve the positive definite system matvec(x) = rhs, preconditioned by its `diagonal`.

    Returns NaNs immediately if `rhs` is not finite, for example after an overflow.
    """
    if not np.isfinite(rhs).all():
        return np.full(len(rhs), np.nan)
    scale = np.abs(rhs).max(initial=0) or 1
    solution = np.zeros(len(rhs))
    residual = rhs / scale
    direction = residual / diagonal
    abs_tolerance = tolerance * np.linalg.norm(residual)
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(residual) <= abs_tolerance:
            return solution * scale
        product = matvec(direction)
        rho = residual @ (residual / diagonal)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal + (residual @ (residual / diagonal)) / rho * direction
        )
    raise ArithmeticError(f"the ratings did not converge in {_MAX_ITERATIONS} passes")
