"""Data quality checks for stored ticks that pass ingestion but distort charts and payouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickplay.functions.times import HOUR_MS, epoch_ms_to_date
from tickplay.operators.sequences import with_lag
from tickplay.plans.prices import price_ratio, priced, trade_period

DIRECTIONS = ("RISE", "EVEN", "FALL")


def build_quality_report(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Count ticks, distinct codes and failures of each quality check per trade day.

    - `no_price`: the price is 0 or less.
    - `outside_range`: a positive price is outside the tick's own daily low and high.
    - `no_direction`: `change` is not one of `DIRECTIONS`.
    - `sent_before_trade`: the message timestamp is earlier than the trade timestamp.
    - `unlisted`: the code is missing from the market table.
    """
    price = F.col("trade_price")
    violations = {
        "no_price": price <= 0,
        "outside_range": (price > 0)
        & ~price.between(F.col("low_price"), F.col("high_price")),
        "no_direction": ~F.col("change").isin(*DIRECTIONS).eqNullSafe(True),
        "sent_before_trade": F.col("timestamp") < F.col("trade_timestamp"),
    }
    trade_day = epoch_ms_to_date(F.col("trade_timestamp")).alias("trade_day")
    counts_by_code = ticks.groupBy(trade_day, "code").agg(
        F.count("*").alias("ticks"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
    )
    unlisted_count = F.when(F.col("market").isNull(), F.col("ticks")).otherwise(0)
    return (
        counts_by_code.join(markets, F.col("code") == F.col("market"), "left")
        .groupBy("trade_day")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.count("*").alias("codes"),
            *(F.sum(name).alias(name) for name in violations),
            F.sum(unlisted_count).alias("unlisted"),
        )
    )


def detect_spikes(ticks: DataFrame, factor: float = 1.03) -> DataFrame:
    """Return ticks priced more than `factor` times above, or below, both adjacent ticks.

    Real price moves persist, so a jump that reverts immediately is treated as a bad tick.
    `price_ratio` is relative to whichever adjacent tick is closer in price.
    """
    candidate_col = "previous.trade_price"
    ratios = price_ratio(candidate_col, "previous_2.trade_price"), price_ratio(
        candidate_col, "trade_price"
    )
    min_ratio = F.least(*ratios)
    max_ratio = F.greatest(*ratios)
    spike_ratio = F.when(min_ratio > factor, min_ratio).when(
        max_ratio < 1 / factor, max_ratio
    )
    ticks_after_spike = with_lag(
        priced(ticks),
        ["code"],
        ["trade_timestamp"],
        trade_period(HOUR_MS),
        ["trade_timestamp", "trade_price"],
        depth=2,
        keep=F.col("previous_2").isNotNull() & spike_ratio.isNotNull(),
    )
    return ticks_after_spike.select(
        "code",
        "previous.trade_timestamp",
        candidate_col,
        F.col("previous_2.trade_price").alias("price_before"),
        F.col("trade_price").alias("price_after"),
        spike_ratio.alias("price_ratio"),
    )
