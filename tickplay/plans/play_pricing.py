"""Join plays to market prices to compute returns and price ranges and to audit balances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickplay.functions.numbers import ceil_div, is_finite
from tickplay.functions.times import MINUTE_MS, SECOND_MS
from tickplay.operators.bursts import sample_time_points
from tickplay.operators.joins import as_of_join
from tickplay.operators.sequences import with_rolling_stats
from tickplay.plans.plays import (
    ROUND_SECONDS,
    SELL_COLUMNS,
    STARTING_BALANCE,
    coin_set,
    sell,
    explode_sells,
    deduplicate_plays,
)
from tickplay.plans.prices import price_ratio, priced

_ROUND_MS = ROUND_SECONDS * SECOND_MS
_MAX_PRICE_AGE_MS = 15 * MINUTE_MS
# Partition each market into five-minute buckets, as in the as-of join.
_ROUNDS_PER_CELL = 5


def sell_prices(plays: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each sell made within its round, with prices as of the round start and the sell time."""
    deduplicated = deduplicate_plays(plays, "received_at", "leverage", *SELL_COLUMNS)
    sells = explode_sells(deduplicated, "play_id", "received_at", "leverage").filter(
        F.col("coin").isNotNull() & F.col("sell_time").between(0, ROUND_SECONDS)
    )
    max_positions = len(SELL_COLUMNS) * plays.count()
    return _with_returns(
        sells, ticks, _sample_round_end_times(plays), max_positions
    ).select("play_id", "slot", "coin", "entry_price", "exit_price", "leveraged_return")


def round_price_range(plays: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the lowest and highest price traded during the round for each play and coin."""
    # `received_at` is an exclusive bound, so the round ends at the last millisecond before it.
    last_ms = ceil_div(F.unix_micros("received_at"), 1000) - 1
    holdings = deduplicate_plays(
        plays, last_ms.alias("trade_timestamp"), "coins"
    ).select("play_id", "trade_timestamp", F.explode(coin_set()).alias("code"))
    timeline = holdings.unionByName(priced(ticks), allowMissingColumns=True)
    sampled_ends_ms = [
        (end_us - 1) // 1000 for end_us in _sample_round_end_times(plays)
    ]
    ranges = with_rolling_stats(
        timeline,
        "code",
        "trade_timestamp",
        "trade_price",
        _ROUND_MS,
        sampled_ends_ms,
        _ROUNDS_PER_CELL,
    )
    return ranges.filter(F.col("play_id").isNotNull()).select(
        "play_id",
        F.col("code").alias("coin"),
        F.col("count").alias("ticks"),
        F.col("min").alias("lowest_price"),
        F.col("max").alias("highest_price"),
    )


def balance_audit(
    plays: DataFrame, ticks: DataFrame, price_tolerance: float = 0.01
) -> DataFrame:
    """Reconcile each finished play's reported balance with one recomputed from stored prices.

    The stake is split evenly across the selected coins. A coin is held until its first valid sell
    or the end of the round, and its loss is capped at its share of the stake. Prices are looked up
    as of entry and exit with no staleness limit; `price_age_ms` is the age of the stalest one.

    Front-end prices may differ from stored prices by `price_tolerance`. For prices older than 15
    minutes, this margin grows with the square root of their age. Scaling it by the leverage and
    the stake gives the balance `tolerance`. The `verdict` is:

    - `impossible` if the balance is negative, which no prices could produce;
    - `unverifiable` if the play has no leverage, no coins, or a coin with no prior price;
    - `overstated` or `understated` if the difference exceeds the tolerance;
    - `inconclusive` if the tolerance exceeds the recomputed gain or loss, or half the stake;
    - `confirmed` otherwise.
    """
    columns = ("received_at", "leverage", "balance")
    finished = deduplicate_plays(
        plays.filter(is_finite("balance")), *columns, "coins", *SELL_COLUMNS
    )
    exit_times = [
        F.when((slot["coin"] == F.col("coin")) & (slot["time"] >= 0), slot["time"])
        for slot in map(F.col, SELL_COLUMNS)
    ]
    # A play with no coins is kept as one placeholder position with `is_held` set to false.
    positions = (
        finished.withColumns({name: sell(name) for name in SELL_COLUMNS})
        .withColumn("coin", F.explode_outer(coin_set()))
        .select(
            "play_id",
            *columns,
            F.col("coin").isNotNull().alias("is_held"),
            F.coalesce("coin", F.lit("")).alias("coin"),
            F.least(*exit_times, F.lit(ROUND_SECONDS)).alias("sell_time"),
        )
    )
    position_return = F.when(F.col("is_held"), F.col("leveraged_return"))
    growth_factor = F.when(position_return < -1, 0.0).otherwise(1 + position_return)
    is_verifiable = (F.count(growth_factor) == F.count("*")) & (F.col("leverage") > 0)
    # The comma count plus one is an upper bound on the number of coins and avoids parsing JSON.
    comma_count = F.coalesce(F.regexp_count("coins", F.lit(",")), F.lit(0))
    max_positions = plays.agg(F.sum(comma_count + 1)).first()[0] or 0
    recomputed = (
        _with_returns(
            positions, ticks, _sample_round_end_times(plays), max_positions, dated=True
        )
        .groupBy("play_id", "leverage", F.col("balance").alias("reported_balance"))
        .agg(
            F.count_if("is_held").alias("coins"),
            F.when(is_verifiable, STARTING_BALANCE * F.avg(growth_factor)).alias(
                "expected_balance"
            ),
            F.when(is_verifiable, F.max("price_age_ms")).alias("price_age_ms"),
        )
    )
    difference = F.col("reported_balance") - F.col("expected_balance")
    age_ratio = F.col("price_age_ms") / _MAX_PRICE_AGE_MS
    staleness_factor = F.when(age_ratio <= 1, 1.0).otherwise(F.sqrt(age_ratio))
    tolerance = (
        F.col("leverage") * float(STARTING_BALANCE * price_tolerance) * staleness_factor
    )
    abs_pnl = F.abs(F.col("expected_balance") - STARTING_BALANCE)
    verdict = (
        F.when(F.col("reported_balance") < 0, "impossible")
        .when(difference.isNull(), "unverifiable")
        .when(difference > tolerance, "overstated")
        .when(difference < -tolerance, "understated")
        .when(tolerance > F.least(abs_pnl, F.lit(STARTING_BALANCE / 2)), "inconclusive")
        .otherwise("confirmed")
    )
    audit_columns = {
        "difference": difference,
        "tolerance": tolerance,
        "verdict": verdict,
    }
    return recomputed.withColumns(audit_columns)


def _sample_round_end_times(plays: DataFrame) -> list[int]:
    """Return the round end times of a sample of plays, in epoch microseconds."""
    return [end_us for end_us, _ in sample_time_points(plays, "received_at", "play_id")]


def _with_returns(
    positions: DataFrame,
    ticks: DataFrame,
    sampled_ends_us: list[int],
    max_positions: int,
    dated: bool = False,
) -> DataFrame:
    """Add prices and returns to distinct `coin` positions held from round start to `sell_time`.

    `max_positions` is an upper bound on the row count, used to partition the join. If `dated` is
    true, also add `price_age_ms`, the age of the staler of the entry and exit prices.
    """
    start_ms = F.unix_millis("received_at") - _ROUND_MS
    holding_ms = F.col("sell_time") * SECOND_MS
    prices = priced(ticks).toDF("coin", "at", "price")
    joined = as_of_join(
        positions.withColumn("at", start_ms).drop("received_at"),
        prices.withColumn("price", F.struct("price", "at")) if dated else prices,
        key="coin",
        time="at",
        value="price",
        delays={"entry_price": F.lit(0), "exit_price": holding_ms},
        max_delay_ms=_ROUND_MS,
        landmark_times=[end_us // 1000 - _ROUND_MS for end_us in sampled_ends_us],
        probe_count=max_positions,
    )
    if dated:
        entry_tick = F.col("entry_price")
        exit_tick = F.col("exit_price")
        ages = F.try_subtract("at", entry_tick.at), F.try_subtract(
            F.col("at") + holding_ms, exit_tick.at
        )
        joined = joined.withColumn("price_age_ms", F.greatest(*ages))
        joined = joined.withColumns(
            {"entry_price": entry_tick.price, "exit_price": exit_tick.price}
        )
    price_return = price_ratio("exit_price", "entry_price") - 1
    return joined.withColumn("leveraged_return", F.col("leverage") * price_return)
