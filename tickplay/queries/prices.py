"""Queries on stored prices and ticker frames."""

from pyspark.sql import DataFrame, SparkSession

from tickplay.jobs.ticks import publish_quote_board, write_candles
from tickplay.plans import comovement, frames, price_quality, prices, wipeouts
from tickplay.session import scratch_folder
from tickplay.sources.tables import read_table, read_tables


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the quote board: each market's latest tick with its names and warning flag."""
    ticks, markets = read_tables(spark, data_dir, "tick_store", "market_codes")
    return publish_quote_board(ticks, markets, scratch_folder(spark, "quote-board"))


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write minute, hourly and daily candles for each market."""
    ticks = read_table(spark, data_dir, "tick_store")
    return write_candles(ticks, scratch_folder(spark, "candles"))


def price_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to one price per market and minute, forward-filling short gaps."""
    return prices.chart_series(read_table(spark, data_dir, "tick_store"))


def price_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its market's mean, low and high over a trailing one-hour window."""
    return prices.moving_average(read_table(spark, data_dir, "tick_store"))


def price_exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of one-minute closing prices."""
    return prices.exponential_averages(read_table(spark, data_dir, "tick_store"))


def daily_market_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, maximum drawdown and return per market and day."""
    return prices.daily_risk(read_table(spark, data_dir, "tick_store"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 gainers and losers for each day."""
    return prices.find_top_movers(
        *read_tables(spark, data_dir, "tick_store", "market_codes")
    )


def tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-market halts and feed-wide outages."""
    return prices.gaps(read_table(spark, data_dir, "tick_store"))


def cross_quote_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ticks quoted in other coins to KRW and compute the premium over the coin's KRW market."""
    return prices.cross_quote_premium(read_table(spark, data_dir, "tick_store"))


def market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly returns for every pair of markets."""
    return comovement.compute_market_correlations(
        read_table(spark, data_dir, "tick_store")
    )


def market_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markets with correlated price movements."""
    return comovement.cluster_markets(read_table(spark, data_dir, "tick_store"))


def hourly_trade_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total volume, buy volume and VWAP per market and hour."""
    return frames.compute_hourly_trade_flow(read_table(spark, data_dir, "ticker_feed"))


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of ticks with a missing price, inconsistent fields or an unlisted market."""
    return price_quality.build_quality_report(
        *read_tables(spark, data_dir, "tick_store", "market_codes")
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stored prices that deviate sharply from both the previous and the next price."""
    return price_quality.detect_spikes(read_table(spark, data_dir, "tick_store"))


def leverage_wipeout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how often and how quickly positions at each leverage would have been liquidated."""
    return wipeouts.backtest_liquidations(read_table(spark, data_dir, "tick_store"))
