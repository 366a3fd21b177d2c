"""Predict whether a market will close higher in the next hour, as a hint for players."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickplay.functions.times import HOUR_MS, period_start
from tickplay.models.logistic import TRAINING_END, fit_logistic_regression
from tickplay.plans.prices import get_close_prices, price_ratio, trade_period
from tickplay.session import materialize

_LOOKBACKS = (1, 2, 3)
# Typical hourly return. Returns are scaled by it before tanh, so spikes cannot dominate the fit.
_TYPICAL_PRICE_MOVE = 0.02


def predict_price_direction(
    ticks: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability of a higher next close, per market and hour from `training_end` on.

    The features are the market's momentum over its last few closes, so a prediction never uses
    ticks after its own hour. Training uses only labels that were final by `training_end`.
    """
    market_window = Window.partitionBy("code").orderBy("hour")
    hour = F.col("hour")
    features = {}
    for lookback in _LOOKBACKS:
        log_return = F.log(
            price_ratio(
                "close_price", F.lag("close_price", lookback).over(market_window)
            )
        )
        scale = _TYPICAL_PRICE_MOVE * F.sqrt(
            hour - F.lag(hour, lookback).over(market_window)
        )
        features[f"momentum_{lookback}"] = F.coalesce(
            F.tanh(log_return / scale), F.lit(0.0)
        )
    went_up = F.when(
        F.lead(hour).over(market_window) == hour + 1,
        F.lead("close_price").over(market_window) > F.col("close_price"),
    )
    hourly_closes = get_close_prices(ticks, trade_period(HOUR_MS).alias("hour"))
    examples = hourly_closes.withColumns({**features, "went_up": went_up}).dropna(
        subset="went_up"
    )
    examples = materialize(examples, "hourly-cases")

    train_df = examples.filter(period_start(hour + 2, HOUR_MS) <= F.lit(training_end))
    probability = fit_logistic_regression(
        train_df, list(map(F.col, features)), F.col("went_up")
    )
    predictions = examples.select(
        "code",
        period_start(hour, HOUR_MS).alias("hour_start"),
        "went_up",
        probability.alias("probability"),
    )
    return predictions.filter(F.col("hour_start") >= F.lit(training_end))
