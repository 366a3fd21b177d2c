"""Correlation and clustering of markets by hourly returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickplay.functions.times import HOUR_MS
from tickplay.operators.components import connected_components
from tickplay.operators.correlation import compute_pairwise_correlations
from tickplay.plans.prices import get_close_prices, price_ratio, priced, trade_period


def compute_hourly_returns(ticks: DataFrame) -> DataFrame:
    """Return each market's hourly closes with the `log_return` since its previous close, if any."""
    hourly_closes = get_close_prices(ticks, trade_period(HOUR_MS).alias("hour"))
    previous_close = F.lag("close_price").over(
        Window.partitionBy("code").orderBy("hour")
    )
    return hourly_closes.withColumn(
        "log_return", F.log(price_ratio("close_price", previous_close))
    )


def compute_market_correlations(ticks: DataFrame, min_hours: int = 5) -> DataFrame:
    """Correlate hourly returns for all market pairs with at least `min_hours` hours in common."""
    returns = compute_hourly_returns(ticks).filter(F.col("log_return").isNotNull())
    pairs = compute_pairwise_correlations(returns, "code", "hour", "log_return")
    correlations = pairs.withColumnsRenamed(
        {"key_a": "code_a", "key_b": "code_b", "steps": "hours"}
    )
    return correlations.filter(F.col("hours") >= min_hours)


def cluster_markets(
    ticks: DataFrame, min_hours: int = 48, min_correlation: float = 0.5
) -> DataFrame:
    """Cluster markets that are connected by correlation, directly or transitively.

    Each cluster is labeled by its smallest code; an unconnected market forms a singleton cluster.
    """
    edges = compute_market_correlations(ticks, min_hours).filter(
        F.col("correlation") >= min_correlation
    )
    components = connected_components(edges, "code_a", "code_b").withColumnRenamed(
        "node", "code"
    )
    sizes = components.groupBy("component").count()
    codes = priced(ticks).select("code").distinct()
    return codes.join(components.join(sizes, "component"), "code", "left").select(
        "code",
        F.coalesce("component", "code").alias("cluster_code"),
        F.coalesce("count", F.lit(1)).alias("cluster_size"),
    )
