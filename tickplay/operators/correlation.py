"""Pairwise Pearson correlation of series with missing values, using tiled matrix products."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickplay.functions.numbers import floor_div
from tickplay.session import materialize

_MOMENTS = ("steps", "sum_a", "sum_b", "squares_a", "squares_b", "products")
# A variance this small relative to the sum of squares is rounding error in a constant series.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def compute_pairwise_correlations(
    df: DataFrame,
    key: str,
    step: str,
    value: str,
    keys_per_tile: int = 64,
    steps_per_tile: int = 2048,
) -> DataFrame:
    """Correlate each pair of keys over the integer steps in which both have a value.

    Returns `key_a` < `key_b`, the number of shared `steps` and the `correlation`, which is null if
    either series is constant over those steps. The key-by-step matrix is split into tiles of about
    `keys_per_tile` by `steps_per_tile`. Each task multiplies two tiles, which avoids a self-join
    on the step and never loads a whole series into one task.
    """
    segments = df.groupBy(
        F.col(key).alias("key"), floor_div(F.col(step), steps_per_tile).alias("span")
    ).agg(
        F.collect_list(
            F.struct(F.pmod(step, F.lit(steps_per_tile)).alias("at"), value)
        ).alias("p")
    )
    segments = materialize(segments, "series")
    num_blocks = max(
        1,
        math.ceil(
            segments.agg(F.approx_count_distinct("key")).first()[0] / keys_per_tile
        ),
    )
    replicated = segments.select(
        "key",
        "span",
        F.col("p")["at"].alias("offsets"),
        F.col("p")[value].alias("numbers"),
        F.pmod(F.hash("key"), F.lit(num_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("partner"),
    ).withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )

    schema = "key_a string, key_b string, " + ", ".join(
        f"{name} double" for name in _MOMENTS
    )
    moments = (
        replicated.groupBy("span", "low", "high")
        .applyInPandas(_compute_tile_moments, schema)
        .groupBy("key_a", "key_b")
        .agg(*(F.sum(name).alias(name) for name in _MOMENTS))
    )

    def centered_norm(side: str) -> Column:
        sum_squares = F.col(f"squares_{side}")
        centered_squares = sum_squares - F.col(f"sum_{side}") ** 2 / F.col("steps")
        return F.when(
            centered_squares > sum_squares * _ZERO_VARIANCE_TOLERANCE,
            F.sqrt(centered_squares),
        )

    co_moment = F.col("products") - F.col("sum_a") * F.col("sum_b") / F.col("steps")
    unclamped = F.try_divide(co_moment, centered_norm("a") * centered_norm("b"))
    correlation = F.when(F.abs(unclamped) > 1, F.signum(unclamped)).otherwise(unclamped)
    return moments.select(
        "key_a",
        "key_b",
        F.col("steps").cast("bigint"),
        correlation.alias("correlation"),
    )


def _compute_tile_moments(pieces: pd.DataFrame) -> pd.DataFrame:
    """Compute the moment sums over shared steps for the key pairs in this pair of blocks."""
    pieces = pieces.sort_values("key")
    width = 1 + max(offsets.max() for offsets in pieces["offsets"])
    values, mask = np.zeros((2, len(pieces), width))
    for row, (offsets, segment_values) in enumerate(
        zip(pieces["offsets"], pieces["numbers"])
    ):
        values[row, offsets] = segment_values
        mask[row, offsets] = 1

    counts = mask @ mask.T
    sums = values @ mask.T
    sum_squares = values**2 @ mask.T
    block_ids = pieces["block"].to_numpy()
    in_block_pair = (
        np.add.outer(block_ids, block_ids)
        == pieces["low"].iat[0] + pieces["high"].iat[0]
    )
    a, b = np.nonzero(np.triu(in_block_pair & (counts > 0), 1))
    matrices = (counts, sums, sums.T, sum_squares, sum_squares.T, values @ values.T)
    keys = pieces["key"].to_numpy()
    moments = {name: matrix[a, b] for name, matrix in zip(_MOMENTS, matrices)}
    return pd.DataFrame({"key_a": keys[a], "key_b": keys[b], **moments})
