"""Analyses of the exchange's ticker frames, which include fields that the store drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickplay.functions.numbers import is_finite
from tickplay.functions.times import HOUR_MS, period_start
from tickplay.operators.bursts import time_slice_id
from tickplay.operators.sequences import with_lag
from tickplay.plans.prices import trade_period

FRAME_ORDER = ("received_at", "frame_id")
# A price is a jump if its ratio to the previous price is outside these bounds.
JUMP_RATIO_BOUNDS = (0.98, 1.02)


def filter_live_trades(frames: DataFrame) -> DataFrame:
    """Keep real-time (not resent) trade frames with a market code and a finite, positive price."""
    is_live = F.col("stream_type") == "REALTIME"
    return frames.filter(
        is_live & F.col("code").isNotNull() & _is_positive("trade_price")
    )


def compute_hourly_trade_flow(frames: DataFrame) -> DataFrame:
    """Aggregate trade count, volume, buy volume and VWAP per market and hour."""
    volume = F.col("trade_volume")
    trades = filter_live_trades(frames).filter(
        F.col("trade_timestamp").isNotNull() & _is_positive("trade_volume")
    )
    hour_start = period_start(trade_period(HOUR_MS), HOUR_MS)
    return trades.groupBy("code", hour_start.alias("hour_start")).agg(
        F.count("*").alias("trades"),
        F.sum(volume).alias("volume"),
        F.sum(F.when(F.col("ask_bid") == "BID", volume).otherwise(0.0)).alias(
            "bid_volume"
        ),
        (F.sum(F.col("trade_price") * volume) / F.sum(volume)).alias("vwap"),
    )


def is_jump(ratio: Column) -> Column:
    """Return whether a price ratio is outside `JUMP_RATIO_BOUNDS`."""
    return ~ratio.between(*JUMP_RATIO_BOUNDS)


def compute_price_move_updates(trades: DataFrame) -> DataFrame:
    """Compute the price moves affected by trades marked `is_new`.

    A move compares a trade with its market's previous trade. Returns new trades that jump, and
    existing trades that now follow a new one, whether or not they jump.
    """
    slice_id = time_slice_id(trades, *FRAME_ORDER)
    previous_price = F.col("previous.trade_price")
    ratio = F.col("trade_price") / previous_price
    needs_update = F.when(F.col("is_new"), is_jump(ratio)).otherwise(
        F.col("previous.is_new")
    )
    lag_columns = ["trade_price", "is_new"]
    return with_lag(
        trades, ["code"], FRAME_ORDER, slice_id, lag_columns, keep=needs_update
    ).select(
        "frame_id",
        "code",
        "received_at",
        previous_price.alias("previous_price"),
        "trade_price",
        ratio.alias("price_ratio"),
    )


def _is_positive(column: str) -> Column:
    return is_finite(column) & (F.col(column) > 0)
