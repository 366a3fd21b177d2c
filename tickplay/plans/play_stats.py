"""Play statistics that supplement the published report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickplay.functions.json_text import parse_strict, string_value
from tickplay.functions.numbers import finite_or_null, is_finite, percent
from tickplay.functions.times import to_utc_date
from tickplay.operators.quantiles import (
    quantile_rank,
    compute_range_boundaries,
    with_ranks,
    with_range_id,
)
from tickplay.operators.sequences import with_running_total
from tickplay.plans.plays import (
    HINTS,
    PAGES,
    SELL_COLUMNS,
    TOP_PERCENTILE,
    coin_set,
    is_canonical_sell,
    parse_sells,
    explode_raw_sells,
    deduplicate_plays,
    parse_canonical_coins,
    with_top_decile_flag,
)
from tickplay.session import materialize

BALANCE_PERCENTS = (10, 25, 50, 75, 90, 99)
SELL_TIME_PERCENTS = (25, 50, 75, 90)
_SETTING_COLUMNS = ("leverage", "airecommend_1", "airecommend_2")
_MAX_PAGE_TIME = 2**31 - 1


def quality_report(plays: DataFrame, markets: DataFrame) -> DataFrame:
    """Count deliveries, distinct plays and the plays failing each data quality check, per day."""
    non_null_coins = F.filter(
        parse_strict("coins", "array<variant>"), lambda x: ~F.is_variant_null(x)
    )
    # Non-string coins become null here, so they never match a market in the join.
    parsed = plays.withColumn(
        "named",
        F.coalesce(parse_canonical_coins(), F.transform(non_null_coins, string_value)),
    )

    def is_invalid_sell(name: str) -> Column:
        parsed_sell = parse_strict(name, "struct<coin: variant, time: int>")
        is_incomplete = (
            string_value(parsed_sell["coin"]).isNull() | parsed_sell["time"].isNull()
        )
        return F.when(~is_canonical_sell(name), is_incomplete)

    invalid_page_times = [
        ~F.col(f"remainingtime_{page}").between(0, _MAX_PAGE_TIME) for page in PAGES
    ]
    violations = {
        "no_name": F.coalesce("username", F.lit("")) == "",
        "bad_coins": F.col("coins").isNotNull() & F.col("named").isNull(),
        "bad_sell": F.greatest(*map(is_invalid_sell, SELL_COLUMNS)),
        "bad_page_time": F.greatest(*invalid_page_times),
        "no_balance": finite_or_null("balance").isNull(),
    }
    flagged = parsed.groupBy(
        "play_id",
        to_utc_date("received_at").alias("play_day"),
        "named",
        *(condition.alias(name) for name, condition in violations.items()),
    ).agg(F.count("*").alias("copies"))

    known_coins = markets.select(
        F.col("market").alias("coin"), F.lit(True).alias("known")
    )
    by_coin = flagged.select("*", F.posexplode_outer("named").alias("place", "coin"))
    is_unknown_coin = F.col("place").isNotNull() & F.col("known").isNull()
    per_play = (
        by_coin.join(known_coins, "coin", "left")
        .groupBy(*flagged.columns)
        .agg(F.bool_or(is_unknown_coin).alias("unknown_coin"))
    )
    check_names = (
        "no_name",
        "bad_coins",
        "unknown_coin",
        "bad_sell",
        "bad_page_time",
        "no_balance",
    )
    return per_play.groupBy("play_day").agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("plays"),
        *(F.count_if(name).alias(name) for name in check_names),
    )


def build_segment_cube(plays: DataFrame) -> DataFrame:
    """Cube counts and mean balances by leverage and hints, for all rows and for the top decile.

    `level` is the grouping ID: bits 4, 2 and 1 mark which of the three columns are rolled up. The
    cube runs on a small pre-aggregated result to avoid expanding every play into eight rows.
    """
    top_balance = F.when(F.col("is_top"), F.col("balance"))
    preaggregated = (
        with_top_decile_flag(plays)
        .groupBy(*_SETTING_COLUMNS)
        .agg(
            F.count("*").alias("plays"),
            F.count("balance").alias("balances"),
            F.sum("balance").alias("sum"),
            F.count(top_balance).alias("top_plays"),
            F.sum(top_balance).alias("top_sum"),
        )
    )
    metrics = {
        "plays": F.sum("plays"),
        "top_plays": F.sum("top_plays"),
        "avg_balance": F.try_divide(F.sum("sum"), F.sum("balances")),
        "top_avg_balance": F.try_divide(F.sum("top_sum"), F.sum("top_plays")),
    }
    cube = preaggregated.cube(*_SETTING_COLUMNS).agg(
        F.grouping_id().cast("int").alias("level"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return cube.select("level", *_SETTING_COLUMNS, *metrics)


def daily_report(plays: DataFrame) -> DataFrame:
    """Compute the report's key metrics per day, using each day's exact top-decile threshold."""
    deduplicated = deduplicate_plays(
        plays,
        to_utc_date("received_at").alias("play_day"),
        "username",
        "airecommend_1",
        "airecommend_2",
        finite_or_null("balance").alias("balance"),
    )
    deduplicated = materialize(deduplicated, "daily-plays")
    activity = deduplicated.groupBy("play_day").agg(
        F.count("*").alias("plays"),
        F.count_distinct("username").alias("players"),
        *(
            F.count_if(f"airecommend_{hint}").alias(f"hint_{hint}_plays")
            for hint in HINTS
        ),
    )

    finished = deduplicated.filter(F.col("balance").isNotNull())
    counts = finished.groupBy("play_day", "balance").count()
    bucketed = with_range_id(
        counts, "balance", compute_range_boundaries(finished, "balance")
    )
    ranked = with_running_total(
        bucketed, ["play_day"], ["balance"], F.col("_range"), F.col("count")
    )
    is_top = F.col("running") >= quantile_rank(F.col("total"), TOP_PERCENTILE)
    top_count = F.when(is_top, F.col("count"))
    balance_stats = ranked.groupBy("play_day").agg(
        (F.sum(F.col("balance") * F.col("count")) / F.sum("count")).alias(
            "avg_balance"
        ),
        F.min(F.when(is_top, F.col("balance"))).alias("threshold"),
        F.sum(top_count).alias("top_plays"),
        (F.sum(F.col("balance") * top_count) / F.sum(top_count)).alias(
            "top_avg_balance"
        ),
    )
    return activity.join(balance_stats, "play_day", "left").fillna({"top_plays": 0})


def compute_coin_top_lift(plays: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute each coin's lift: its selection rate in the top decile relative to all rows."""
    flagged = with_top_decile_flag(plays)
    top_share = flagged.agg(F.avg(F.col("is_top").cast("int"))).scalar()
    coin_list_counts = flagged.groupBy("coins").agg(
        F.count("*").alias("plays"), F.count_if("is_top").alias("top_plays")
    )
    coin_counts = (
        coin_list_counts.withColumn("coin", F.explode(coin_set()))
        .groupBy("coin")
        .agg(F.sum("plays").alias("plays"), F.sum("top_plays").alias("top_plays"))
    )
    lift = F.try_divide(F.col("top_plays") / F.col("plays"), top_share)
    coin_names = markets.select(F.col("market").alias("coin"), "english_name")
    return coin_counts.join(coin_names, "coin", "left").select(
        "coin", "english_name", "plays", "top_plays", lift.alias("lift")
    )


def compute_hint_effect(plays: DataFrame) -> DataFrame:
    """Compute Welch's t statistic for balances with and without each hint, per leverage."""
    finished = deduplicate_plays(
        plays.filter(is_finite("balance")), *_SETTING_COLUMNS, "balance"
    )
    flags = [F.col(f"airecommend_{hint}").alias(str(hint)) for hint in HINTS]
    unpivoted = finished.unpivot(["leverage", "balance"], flags, "hint", "used")
    # Force the variance of equal balances to 0; merging partial moments can leave rounding error.
    variance = F.var_samp("balance") * (F.min("balance") < F.max("balance")).cast("int")
    group_stats = (
        unpivoted.filter(F.col("used").isNotNull())
        .groupBy(F.col("hint").cast("int").alias("hint"), "leverage", "used")
        .agg(
            F.count("*").alias("plays"),
            F.avg("balance").alias("mean"),
            (variance / F.count("*")).alias("mean_variance"),
        )
    )

    def get_stat(used: bool, name: str) -> Column:
        return F.max(F.when(F.col("used") == used, F.col(name)))

    comparison = group_stats.groupBy("hint", "leverage").agg(
        F.coalesce(get_stat(True, "plays"), F.lit(0)).alias("plays_with"),
        F.coalesce(get_stat(False, "plays"), F.lit(0)).alias("plays_without"),
        get_stat(True, "mean").alias("avg_with"),
        get_stat(False, "mean").alias("avg_without"),
        F.sqrt(
            get_stat(True, "mean_variance") + get_stat(False, "mean_variance")
        ).alias("std_error"),
    )
    difference = F.col("avg_with") - F.col("avg_without")
    return comparison.withColumn(
        "t_value", F.try_divide(difference, F.col("std_error"))
    )


def build_page_funnel(plays: DataFrame) -> DataFrame:
    """Count the plays that complete each setup page and finish, by day and first-hint usage."""
    steps = {f"page_{page}": F.col(f"remainingtime_{page}") for page in PAGES}
    steps["finished"] = finite_or_null("balance")
    drop_offs = [
        F.when(value.isNull(), index) for index, value in enumerate(steps.values())
    ]
    deduplicated = deduplicate_plays(
        plays,
        to_utc_date("received_at").alias("play_day"),
        "airecommend_1",
        F.coalesce(*drop_offs, F.lit(len(steps))).alias("passed"),
    )
    funnel = deduplicated.groupBy("play_day", "airecommend_1").agg(
        F.count("*").alias("plays"),
        *(
            F.count_if(F.col("passed") > index).alias(name)
            for index, name in enumerate(steps)
        ),
    )
    return funnel.withColumn("finish_ratio", percent(F.col("finished"), F.col("plays")))


def sell_time_quantiles(plays: DataFrame) -> DataFrame:
    """Compute the exact quartiles and 90th percentile of sell times per coin, without deduplicating."""
    sells = parse_sells(explode_raw_sells(plays).groupBy("sell").count()).dropna()
    counts = sells.groupBy("coin", "sell_time").agg(F.sum("count").alias("count"))
    # Bucketing on the high 16 of 32 bits bounds both the bucket size and the number of buckets.
    bucket_id = F.shiftright("sell_time", 16)
    ranked = with_running_total(
        counts, ["coin"], ["sell_time"], bucket_id, F.col("count")
    )

    def quantile(percentile: int) -> Column:
        reaches_rank = F.col("running") >= quantile_rank(F.col("total"), percentile)
        return F.min(F.when(reaches_rank, F.col("sell_time"))).alias(f"p{percentile}")

    return ranked.groupBy("coin").agg(
        F.sum("count").alias("sells"), *map(quantile, SELL_TIME_PERCENTS)
    )


def compute_balance_quantiles(plays: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Approximate balance quantiles overall and per leverage, with rank error at most n / `accuracy`."""
    valid_plays = plays.filter(F.col("balance").isNotNull() & ~F.isnan("balance"))
    fractions = [percentile / 100 for percentile in BALANCE_PERCENTS]
    quantiles = valid_plays.rollup("leverage").agg(
        F.when(F.grouping("leverage") == 1, "all").otherwise("leverage").alias("scope"),
        F.count("*").alias("plays"),
        F.percentile_approx("balance", fractions, accuracy).alias("balance"),
    )
    exploded = quantiles.withColumn("percent", F.lit(list(BALANCE_PERCENTS))).select(
        "scope", "leverage", "plays", F.inline(F.arrays_zip("percent", "balance"))
    )
    return exploded.select("scope", "leverage", "percent", "plays", "balance")


def rank_plays(plays: DataFrame) -> DataFrame:
    """Compute each finished play's exact overall rank, rank within its leverage and percentile rank."""
    finished = plays.filter(is_finite("balance"))
    deduplicated = deduplicate_plays(finished, "balance", "leverage")
    return with_ranks(
        deduplicated,
        "balance",
        "leverage",
        compute_range_boundaries(finished, "balance"),
    ).select(
        "play_id",
        "balance",
        F.col("rank").alias("overall_rank"),
        F.col("group_rank").alias("leverage_rank"),
        percent(F.col("smaller"), F.col("total")).alias("beaten_ratio"),
    )
