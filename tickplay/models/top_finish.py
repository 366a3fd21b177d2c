"""Predict top-decile finishes from a player's choices."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickplay.functions.numbers import is_finite
from tickplay.models.logistic import TRAINING_END, fit_logistic_regression
from tickplay.plans.plays import (
    HINTS,
    MAX_LEVERAGE,
    is_top,
    compute_top_decile_threshold,
    deduplicate_plays,
    used_hint,
)
from tickplay.session import materialize

_INPUT_COLUMNS = ("leverage", "airecommend_1", "airecommend_2", "balance")


def predict_top_finish(
    plays: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the top-decile probability of each finished play from `training_end` on.

    The threshold and the model are fitted only on the plays before `training_end`. The features
    are leverage, which widens the outcome distribution, and the hints, which shift it.
    """
    finished_plays = plays.filter(is_finite("balance"))
    is_train = F.col("received_at") < F.lit(training_end)
    train_df = materialize(
        deduplicate_plays(finished_plays.filter(is_train), *_INPUT_COLUMNS),
        "training-plays",
    )
    threshold = compute_top_decile_threshold(train_df)

    clipped_leverage = F.least(F.greatest("leverage", F.lit(0)), F.lit(MAX_LEVERAGE))
    log_leverage = F.log1p(clipped_leverage)
    hints = [used_hint(hint).cast("double") for hint in HINTS]
    features = [
        log_leverage,
        log_leverage * log_leverage,
        clipped_leverage == 0,
        *hints,
        *(hint * log_leverage for hint in hints),
    ]
    probability = fit_logistic_regression(train_df, features, is_top(threshold))

    test_df = deduplicate_plays(
        finished_plays.filter(~is_train & F.lit(threshold is not None)), *_INPUT_COLUMNS
    )
    return test_df.select(
        "play_id", is_top(threshold).alias("is_top"), probability.alias("probability")
    )
