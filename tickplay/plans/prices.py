"""Charts and indicators computed from stored ticks.

Ticks are unique on (code, trade_timestamp), so a market has at most 3,600,000 of them per hour.
Order-dependent operations run on hourly partitions or on aggregates, which bounds partition size
even for high-volume markets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickplay.functions.numbers import ceil_div, floor_div
from tickplay.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    epoch_ms_to_date,
    period_start,
)
from tickplay.operators.joins import as_of_join
from tickplay.operators.picking import last_per_key, top_n_per_group
from tickplay.operators.sequences import with_exponential_averages, with_rolling_stats

CANDLE_MINUTES = (1, 60, 1440)
EMA_SPANS = {"ema_12": 12, "ema_26": 26}
BASE_CURRENCY = "KRW"
_MINUTES_PER_DAY = DAY_MS // MINUTE_MS


def priced(ticks: DataFrame) -> DataFrame:
    """Select code, time and price of ticks with a positive price; the feed sends 0 if missing."""
    return ticks.filter(F.col("trade_price") > 0).select(
        "code", "trade_timestamp", "trade_price"
    )


def trade_period(width_ms: int) -> Column:
    """Return the index of the `width_ms` time bucket that contains the trade timestamp."""
    return floor_div(F.col("trade_timestamp"), width_ms)


def price_ratio(price: Column | str, base: Column | str) -> Column:
    """Return `price` / `base` as a double; decimal division would keep only six decimal places."""
    return F.try_divide(
        F.positive(price).cast("double"), F.positive(base).cast("double")
    )


def get_close_prices(ticks: DataFrame, period: Column) -> DataFrame:
    """Return each market's last price as `close_price` for every `period` with trades."""
    close_price = F.max_by("trade_price", "trade_timestamp")
    return priced(ticks).groupBy("code", period).agg(close_price.alias("close_price"))


def quote_board(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each market's latest tick, names and warning; `listed` flags codes in `markets`."""
    # Grouping by the string column lets the full scan use hash instead of sort aggregation.
    latest_by_change = ticks.groupBy("code", "change").agg(
        F.max("trade_timestamp").alias("trade_timestamp"),
        F.max_by("trade_price", "trade_timestamp").alias("trade_price"),
        F.max_by("change_rate", "trade_timestamp").alias("change_rate"),
    )
    quotes = last_per_key(latest_by_change, ["code"], ["trade_timestamp"])
    return quotes.join(markets, F.col("code") == F.col("market"), "full").select(
        F.coalesce("code", "market").alias("code"),
        "trade_timestamp",
        "trade_price",
        "change",
        "change_rate",
        "korean_name",
        "english_name",
        "market_warning",
        F.col("market").isNotNull().alias("listed"),
    )


def build_minute_candles(ticks: DataFrame) -> DataFrame:
    """Build one OHLC candle per market and `minute` index that has ticks.

    Ticks without a positive price are ignored; a minute with only those has 0 ticks and null prices.
    """
    price = F.when(F.col("trade_price") > 0, F.col("trade_price"))
    timestamp = F.when(F.col("trade_price") > 0, F.col("trade_timestamp"))
    return ticks.groupBy("code", trade_period(MINUTE_MS).alias("minute")).agg(
        F.min_by(price, timestamp).alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max_by(price, timestamp).alias("close_price"),
        F.count(price).alias("ticks"),
    )


def candles(ticks: DataFrame, widths: Sequence[int] = CANDLE_MINUTES) -> DataFrame:
    """Roll up minute candles into OHLC candles per market for each of `widths`, in minutes."""
    periods = [
        F.struct(
            F.lit(width).alias("width_minutes"),
            floor_div(F.col("minute"), width).alias("period"),
        )
        for width in widths
    ]
    minute_candles = build_minute_candles(priced(ticks)).select(
        "*", F.inline(F.array(*periods))
    )
    start = period_start(F.col("period"), F.col("width_minutes") * MINUTE_MS)
    rolled_up = minute_candles.groupBy("code", "width_minutes", "period").agg(
        start.alias("period_start"),
        F.min_by("open_price", "minute").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "minute").alias("close_price"),
        F.sum("ticks").alias("ticks"),
    )
    return rolled_up.drop("period")


def chart_series(ticks: DataFrame, carry_minutes: int = 15) -> DataFrame:
    """Resample to one price per market and minute, forward-filled for less than `carry_minutes`.

    Each minute's last tick is forward-filled until the next one. The fill is partitioned by day,
    so a tick shortly before midnight is also copied into the next day's partition.
    """
    rounded_up_minute = ceil_div(F.col("trade_timestamp"), MINUTE_MS)
    quotes = (
        priced(ticks)
        .groupBy("code", rounded_up_minute.alias("first"))
        .agg(
            F.max("trade_timestamp").alias("at"),
            F.max_by("trade_price", "trade_timestamp").alias("price"),
        )
    )
    first_minute = F.col("first")
    last_minute = F.col("first") + (carry_minutes - 1)
    days = F.sequence(
        floor_div(first_minute, _MINUTES_PER_DAY),
        floor_div(last_minute, _MINUTES_PER_DAY),
    )
    next_quote_minute = F.lead("first").over(
        Window.partitionBy("code", "day").orderBy("first")
    )
    day_start = F.col("day") * _MINUTES_PER_DAY
    fill_ranges = quotes.withColumn("day", F.explode(days)).withColumns(
        {
            "since": F.greatest(first_minute, day_start),
            "until": F.least(
                last_minute, next_quote_minute - 1, day_start + (_MINUTES_PER_DAY - 1)
            ),
        }
    )
    filled = fill_ranges.filter(F.col("since") <= F.col("until")).withColumn(
        "minute", F.explode(F.sequence("since", "until"))
    )
    return filled.select(
        "code",
        period_start(F.col("minute"), MINUTE_MS).alias("minute_at"),
        "price",
        (F.try_multiply("minute", F.lit(MINUTE_MS)) - F.col("at")).alias("age_ms"),
    )


def moving_average(ticks: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """Compute each tick's trailing-window count and mean, min and max price within its market."""
    stats = with_rolling_stats(
        priced(ticks), "code", "trade_timestamp", "trade_price", window_ms
    )
    return stats.select(
        "code",
        "trade_timestamp",
        F.col("count").alias("window_ticks"),
        (F.col("sum") / F.col("count")).alias("avg_price"),
        F.col("min").alias("min_price"),
        F.col("max").alias("max_price"),
    )


def exponential_averages(ticks: DataFrame) -> DataFrame:
    """Compute fast and slow EMAs over each market's full history of minute closes."""
    minute_closes = get_close_prices(ticks, trade_period(MINUTE_MS).alias("minute"))
    return with_exponential_averages(
        minute_closes, "code", "minute", "close_price", EMA_SPANS
    ).select(
        "code",
        period_start(F.col("minute"), MINUTE_MS).alias("minute_start"),
        "close_price",
        *EMA_SPANS,
    )


def daily_risk(ticks: DataFrame) -> DataFrame:
    """Compute realized volatility, maximum drawdown and return per market and day.

    Ticks are aggregated by hour, then by day. The second stage adds the return from one hour's
    close to the next hour's open, and the drawdown from an earlier hour's peak to a later low.
    """
    price = F.col("price")
    prices = priced(ticks).select(
        "code",
        "trade_timestamp",
        trade_period(HOUR_MS).alias("hour"),
        F.col("trade_price").cast("double").alias("price"),
    )
    hour_window = Window.partitionBy("hour", "code").orderBy("trade_timestamp")
    tick_metrics = prices.withColumns(
        {
            "square": F.log(price / F.lag(price).over(hour_window)) ** 2,
            "fall": 1 - price / F.max(price).over(hour_window),
        }
    )
    hourly_stats = tick_metrics.groupBy("code", "hour").agg(
        epoch_ms_to_date(F.min("trade_timestamp")).alias("trade_day"),
        F.count("*").alias("ticks"),
        F.min_by(price, "trade_timestamp").alias("open"),
        F.max_by(price, "trade_timestamp").alias("close"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
        F.sum("square").alias("squares"),
        F.max("fall").alias("fall"),
    )
    day_window = Window.partitionBy("code", "trade_day").orderBy("hour")
    prior_peak = F.max("high").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_hour_stats = hourly_stats.withColumns(
        {
            "link": F.log(F.col("open") / F.lag("close").over(day_window)) ** 2,
            "long_fall": 1 - F.col("low") / prior_peak,
        }
    ).fillna(0, ["squares", "link"])
    return cross_hour_stats.groupBy("code", "trade_day").agg(
        F.sum("ticks").alias("ticks"),
        F.sqrt(F.sum(F.col("squares") + F.col("link"))).alias("volatility"),
        F.max(F.greatest("fall", "long_fall")).alias("max_drawdown"),
        (F.max_by("close", "hour") / F.min_by("open", "hour") - 1).alias("day_return"),
    )


def find_top_movers(ticks: DataFrame, markets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers relative to the previous calendar day's close."""
    daily_closes = get_close_prices(
        ticks, epoch_ms_to_date(F.col("trade_timestamp")).alias("trade_day")
    )
    previous_day_window = (
        Window.partitionBy("code")
        .orderBy(F.unix_date("trade_day"))
        .rangeBetween(-1, -1)
    )
    price_change = (
        price_ratio("close_price", F.max("close_price").over(previous_day_window)) - 1
    )
    day_return = F.col("day_return")
    daily_returns = (
        daily_closes.withColumn("day_return", price_change)
        .filter(day_return != 0)
        .withColumn("direction", F.when(day_return > 0, "RISE").otherwise("FALL"))
    )
    # Round so that returns differing only by floating-point error tie; break ties by code.
    rank_order = [F.round(F.abs(day_return), 9).desc(), "code"]
    movers = top_n_per_group(
        daily_returns, ["trade_day", "direction"], rank_order, top_n
    )
    return movers.join(markets, F.col("code") == F.col("market"), "left").select(
        "trade_day",
        "direction",
        "position",
        "code",
        "english_name",
        "close_price",
        "day_return",
    )


def gaps(ticks: DataFrame, longer_than_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Find trading gaps longer than `longer_than_ms`, per market and feed-wide (null code).

    Such a gap cannot fit inside a time bucket of that width, so only the first and last trade of
    each bucket need to be sorted.
    """
    market_bounds = ticks.groupBy(
        "code", trade_period(longer_than_ms).alias("period")
    ).agg(
        F.min("trade_timestamp").alias("first"), F.max("trade_timestamp").alias("last")
    )
    period_bounds = (
        market_bounds.withColumn("code", F.explode(F.array("code", F.lit(None))))
        .groupBy("code", "period")
        .agg(F.min("first").alias("first_after"), F.max("last").alias("last"))
    )
    last_before = F.lag("last").over(Window.partitionBy("code").orderBy("period"))
    adjacent_trades = period_bounds.select(
        "code", last_before.alias("last_before"), "first_after"
    )
    intervals = adjacent_trades.withColumn(
        "gap_ms", F.try_subtract("first_after", "last_before")
    )
    return intervals.filter(F.col("gap_ms") > longer_than_ms)


def cross_quote_premium(ticks: DataFrame, max_age_ms: int = HOUR_MS) -> DataFrame:
    """Convert ticks quoted in another coin to KRW, and compare with the coin's own KRW market."""
    code = F.col("code")
    krw_prefix = f"{BASE_CURRENCY}-"
    # Emit two lookup rows per tick: one for the quote currency and one for the traded coin.
    lookups = priced(ticks).filter(code.contains("-") & ~code.startswith(krw_prefix))
    lookups = lookups.select(
        "*", F.posexplode(F.split(code, "-", 2)).alias("side", "coin")
    )
    krw_prices = (
        priced(ticks)
        .filter(code.startswith(krw_prefix))
        .select(
            F.substr(code, F.lit(len(krw_prefix) + 1)).alias("coin"),
            "trade_timestamp",
            F.col("trade_price").alias("price"),
        )
    )
    joined = as_of_join(
        lookups, krw_prices, "coin", "trade_timestamp", "price", max_age_ms, HOUR_MS
    )
    ticks_with_rates = joined.groupBy("code", "trade_timestamp", "trade_price").agg(
        F.min_by("price", "side").alias("rate"),
        F.max_by("price", "side").alias("direct"),
    )
    converted_price = F.col("trade_price").cast("double") * F.col("rate").cast("double")
    return ticks_with_rates.select(
        "code",
        "trade_timestamp",
        converted_price.alias("converted_price"),
        F.col("direct").cast("double").alias("direct_price"),
        price_ratio("direct", converted_price).alias("price_ratio"),
    )
