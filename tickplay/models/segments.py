"""Segment players with k-means on how often they use the hints and high leverage."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickplay.plans.plays import filter_named_plays, deduplicate_plays, used_hint
from tickplay.session import materialize

HIGH_LEVERAGE = 25
SHARES = ("hint_1_share", "hint_2_share", "high_leverage_share")

_GRID_STEPS = 20
_STARTS = 10
_MAX_STEPS = 500
_SETTLED_SHIFT = 2e-4


def segment_players(
    plays: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each player's three `SHARES` and the `segment` of the nearest centroid.

    K-means is prone to poor local optima, and each restart would cost many passes over all
    players. The restarts therefore run on a grid summary of at most 21^3 cells, and only the best
    result is refined on the full data until it converges.
    """
    players = materialize(_compute_player_shares(plays), "player-shares")
    grid_cell = F.array(*(F.rint(F.col(name) * _GRID_STEPS) for name in SHARES))
    cell_stats = sorted(_collect_group_means(players, grid_cell).values())
    if not cell_stats:
        return players.withColumn("segment", F.lit(0))

    summary = np.array(cell_stats)
    rng = np.random.default_rng(seed)
    trials = [
        _run_weighted_kmeans(summary[:, :-1], summary[:, -1], num_segments, rng)
        for _ in range(_STARTS)
    ]
    centroids = np.array(sorted(min(trials, key=lambda trial: trial[0])[1].tolist()))
    for _ in range(_MAX_STEPS):
        prev_centroids = centroids.copy()
        for segment, stats in _collect_group_means(
            players, _nearest_centroid(centroids)
        ).items():
            centroids[segment] = stats[:-1]
        if np.abs(centroids - prev_centroids).max() < _SETTLED_SHIFT:
            return players.withColumn("segment", _nearest_centroid(centroids))
    raise ArithmeticError(f"the segments have not settled after {_MAX_STEPS} steps")


def _compute_player_shares(plays: DataFrame) -> DataFrame:
    conditions = (
        used_hint(1),
        used_hint(2),
        (F.col("leverage") >= HIGH_LEVERAGE).eqNullSafe(True),
    )
    flags = [
        condition.cast("int").alias(name) for condition, name in zip(conditions, SHARES)
    ]
    unique_plays = deduplicate_plays(filter_named_plays(plays), "username", *flags)
    return unique_plays.groupBy("username").agg(
        *(F.avg(name).alias(name) for name in SHARES)
    )


def _collect_group_means(players: DataFrame, group_key: Column) -> dict:
    """Collect each group's mean shares, then its player count. The key must be low-cardinality."""
    rows = players.groupBy(group_key).agg(*map(F.avg, SHARES), F.count("*")).collect()
    return {tuple(key) if isinstance(key, list) else key: stats for key, *stats in rows}


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = ", ".join(
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(SHARES, centroid)
        )
        for centroid in centroids.tolist()
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, size: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the grid summary; return the squared error and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < size and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    error = np.inf
    while (new_error := weights @ squared_distances(centroids).min(axis=1)) < error:
        error = new_error
        assignments = squared_distances(centroids).argmin(axis=1)
        for segment in np.unique(assignments):
            in_segment = assignments == segment
            centroids[segment] = np.average(
                points[in_segment], axis=0, weights=weights[in_segment]
            )
    return error, centroids
