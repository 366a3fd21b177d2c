"""Estimate the joint effect of leverage and the two hints on the final balance."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickplay.functions.numbers import is_finite
from tickplay.plans.plays import HINTS, deduplicate_plays, used_hint

TERMS = (
    "intercept",
    "leverage",
    "hint_1",
    "hint_2",
    "leverage_hint_1",
    "leverage_hint_2",
)


def fit_balance_regression(plays: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression of balance on the unscaled `TERMS`, with an unpenalized intercept.

    The model is linear in leverage within each of the four hint combinations, so one aggregation
    yields the sufficient statistics. The coefficients are solved from these centred moments as a
    small least-squares problem, which avoids squaring large sums.
    """
    valid_plays = plays.filter(F.col("leverage").isNotNull() & is_finite("balance"))
    hint_flags = [used_hint(hint).cast("int").alias(f"hint_{hint}") for hint in HINTS]
    groups = deduplicate_plays(valid_plays, "leverage", "balance", *hint_flags).groupBy(
        "hint_1", "hint_2"
    )
    moments = groups.agg(
        F.count("*").alias("plays"),
        F.avg("leverage"),
        F.avg("balance"),
        F.regr_sxx("balance", "leverage"),
        F.regr_sxy("balance", "leverage"),
    ).collect()

    design = list(math.sqrt(penalty) * np.eye(len(TERMS))[1:])
    targets = [0.0] * len(design)
    for hint_1, hint_2, count, mean_leverage, mean_balance, sxx, sxy in moments:
        feature_means = np.array(
            [
                1,
                mean_leverage,
                hint_1,
                hint_2,
                mean_leverage * hint_1,
                mean_leverage * hint_2,
            ]
        )
        design.append(math.sqrt(count) * feature_means)
        targets.append(math.sqrt(count) * mean_balance)
        if sxx > 0:
            design.append(math.sqrt(sxx) * np.array([0, 1, 0, 0, hint_1, hint_2]))
            targets.append(sxy / math.sqrt(sxx))
    coefficients = np.linalg.lstsq(np.array(design), np.array(targets))[0]

    terms = [
        F.struct(F.lit(term).alias("term"), F.lit(coefficient).alias("coefficient"))
        for term, coefficient in zip(TERMS, coefficients.tolist())
    ]
    play_count = F.lit(sum(group.plays for group in moments)).cast("bigint")
    single_row_df = plays.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(F.array(*terms)), play_count.alias("plays")
    ).filter(play_count > 0)
