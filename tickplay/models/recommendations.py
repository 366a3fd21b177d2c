"""Recommend coins that a player has not selected yet, using collaborative filtering.

The model is the closed-form item-to-item regression (EASE) of Steck, "Embarrassingly Shallow
Autoencoders for Sparse Data" (2019). It needs one pass over the players to train and one to score.
"""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickplay.models.logistic import TRAINING_END
from tickplay.operators.vectors import sum_over_batches, unnest
from tickplay.plans.plays import coin_set, filter_named_plays, deduplicate_plays
from tickplay.session import materialize

MAX_CANDIDATES = 8192
_L2_PENALTY_PER_PLAYER = 0.01
_PLAYER_BATCH_SIZE = 1000


def recommend_coins(
    plays: DataFrame,
    markets: DataFrame,
    training_end: datetime = TRAINING_END,
    top_k: int = 3,
) -> DataFrame:
    """Recommend up to `top_k` new coins per player, trained on the plays before `training_end`.

    Candidates are all listed markets selected at least once in the training period, so the model
    size is bounded by the exchange's market list. Raises ValueError if there are more than
    `MAX_CANDIDATES`.
    """
    train_df = filter_named_plays(plays).filter(
        F.col("received_at") < F.lit(training_end)
    )
    interactions = (
        deduplicate_plays(train_df, "username", "coins")
        .withColumn("coin", F.explode(coin_set()))
        .groupBy("username", "coin")
        .count()
        .join(markets, F.col("coin") == F.col("market"), "left_semi")
    )
    interactions = materialize(interactions, "coin-picks")
    # The unpartitioned window is safe: it sees at most one row per listed market.
    popularity_window = Window.orderBy(F.desc("count"), "coin")
    candidates = interactions.groupBy("coin").count()
    candidates = candidates.select(
        "coin", (F.row_number().over(popularity_window) - 1).alias("item")
    )
    candidates = materialize(candidates, "coin-candidates")
    num_items = candidates.count()
    if num_items > MAX_CANDIDATES:
        raise ValueError(
            f"a model of {num_items} coins would not fit into a task's memory"
        )
    players = (
        interactions.join(candidates, "coin")
        .groupBy("username")
        .agg(F.collect_list(F.struct("item", "count")).alias("tried"))
    )

    def compute_partial_gram(batch: pa.RecordBatch) -> np.ndarray:
        preference_blocks = (
            _build_preference_matrix(chunk, num_items) for chunk in _split_batch(batch)
        )
        return sum(block.T @ block for block in preference_blocks)

    gram = sum_over_batches(
        players.select("tried"), compute_partial_gram, (num_items, num_items)
    )
    inverse = np.linalg.inv(
        gram + _L2_PENALTY_PER_PLAYER * gram.trace() * np.eye(num_items)
    )
    weights = -inverse / inverse.diagonal()

    def recommend_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
            preferences = _build_preference_matrix(chunk, num_items)
            # Round so that ties go to the more popular coin regardless of summation order.
            scores = np.where(
                preferences > 0, -np.inf, (preferences @ weights).round(12)
            )
            top_items = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
            player_idx, rank = np.nonzero(
                np.take_along_axis(preferences, top_items, axis=1) == 0
            )
            yield pa.record_batch(
                {
                    "username": chunk["username"].take(player_idx),
                    "position": pa.array(rank + 1, pa.int32()),
                    "item": pa.array(top_items[player_idx, rank], pa.int32()),
                }
            )

    recommendations = players.mapInArrow(
        recommend_batches, "username string, position int, item int"
    )
    return recommendations.join(candidates, "item").select(
        "username", "position", "coin"
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + _PLAYER_BATCH_SIZE]
        for start in range(0, len(batch), _PLAYER_BATCH_SIZE)
    )


def _build_preference_matrix(batch: pa.RecordBatch, num_items: int) -> np.ndarray:
    """Build one row per player, L2-normalized so that shared usernames get no extra weight."""
    player_idx, item_idx, count = unnest(batch["tried"], "item", "count")
    preferences = np.zeros((batch.num_rows, num_items))
    preferences[player_idx, item_idx] = np.sqrt(
        count / np.bincount(player_idx, count)[player_idx]
    )
    return preferences
