"""Audits of the message log and reconciliation against the price store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickplay.functions.json_text import parse_strict
from tickplay.functions.times import epoch_ms_to_date, to_utc_date
from tickplay.plans.ticks import (
    GAME_MARKETS,
    LOG_ORDER,
    MESSAGE_KEY,
    TICK_KEY,
    TICK_VALUE_COLUMNS,
    deduplicate_ticks,
    parse_ticks,
)
from tickplay.session import materialize

LATENCY_PERCENTS = (50, 95, 99)


def partition_progress(messages: DataFrame) -> DataFrame:
    """Report deliveries, distinct messages, missing offsets and the resume offset per partition.

    Offsets are packed into a bitmap of 64-bit words. This deduplicates redeliveries and shrinks
    the shuffle by up to 64x. It also allows counting contiguous offset runs without sorting a
    partition: a run starts at every set bit whose preceding bit is unset.
    """
    offset_bit = F.expr("shiftleft(1L, CAST(msg_offset & 63 AS int))")
    is_allowed = parse_strict("payload", "struct<code: string>")["code"].isin(
        *GAME_MARKETS
    )
    bitmap_words = messages.groupBy(
        "partition_id", F.shiftright("msg_offset", 6).alias("word")
    ).agg(
        F.struct(
            F.bit_or(offset_bit).alias("seen"),
            F.bit_or(F.when(is_allowed, offset_bit).otherwise(0)).alias("allowed"),
            F.count("*").alias("deliveries"),
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            F.max("logged_at").alias("logged_at"),
        ).alias("own")
    )
    # Carry each word's highest bit into the next word, so a run spanning both is counted once.
    exploded_words = bitmap_words.withColumn("step", F.explode(F.lit([0, 1])))
    carry_bit = F.shiftrightunsigned("own.seen", 63) * F.col("step")
    words_with_carry = exploded_words.groupBy(
        "partition_id", F.col("word") + F.col("step")
    ).agg(
        F.max(F.when(F.col("step") == 0, F.col("own"))).alias("own"),
        F.max(carry_bit).alias("carry"),
    )
    run_starts = F.expr("own.seen & ~(shiftleft(own.seen, 1) | carry)")
    distinct_count = F.sum(F.bit_count("own.seen"))
    first_offset = F.min("own.first")
    next_offset = F.try_add(F.max("own.last"), F.lit(1))
    return words_with_carry.groupBy("partition_id").agg(
        F.sum("own.deliveries").alias("deliveries"),
        distinct_count.alias("messages"),
        first_offset.alias("first_offset"),
        next_offset.alias("next_offset"),
        (F.try_subtract(next_offset, first_offset) - distinct_count).alias(
            "missing_offsets"
        ),
        (F.sum(F.bit_count(run_starts)) - 1).alias("gaps"),
        F.sum(F.bit_count("own.allowed")).alias("allowed_messages"),
        F.max("own.logged_at").alias("last_logged_at"),
    )


def write_conflicts(messages: DataFrame) -> DataFrame:
    """Return keys with conflicting messages, whose stored value depends on the write mode."""
    ticks = parse_ticks(messages).distinct()
    log_position = F.struct(*LOG_ORDER)
    key_stats = ticks.groupBy(*TICK_KEY).agg(
        F.count("*").alias("messages"),
        F.count_distinct(F.struct(*TICK_VALUE_COLUMNS)).alias("versions"),
        F.size(F.collect_set("partition_id")).cast("bigint").alias("partitions"),
        F.min_by("trade_price", log_position).alias("first_price"),
        F.max_by("trade_price", log_position).alias("last_price"),
    )
    return key_stats.filter(F.col("versions") > 1)


def reconcile_log_with_store(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Return the store `status` of every key that has a valid message in the log.

    A stored key is `current` if it matches the latest message, `stale` if it matches an earlier one
    and `foreign` otherwise. A missing key is `lost` if it is at or before the store's latest trade
    timestamp, else `pending`. Only the time range covered by the log is read in full from the
    store, and the log is deduplicated on the join keys first, so hot keys do not skew the joins.
    """
    ticks = materialize(parse_ticks(messages), "logged-ticks")
    min_timestamp, max_timestamp = ticks.agg(
        F.min("trade_timestamp"), F.max("trade_timestamp")
    ).first()

    def pack_values(struct_name: str, df: DataFrame) -> DataFrame:
        return df.select(*TICK_KEY, F.struct(*TICK_VALUE_COLUMNS).alias(struct_name))

    stored_ticks = pack_values(
        "stored",
        store.filter(F.col("trade_timestamp").between(min_timestamp, max_timestamp)),
    )
    logged_versions = (
        pack_values("stored", ticks).distinct().withColumn("was_logged", F.lit(True))
    )
    joined = (
        pack_values("latest", deduplicate_ticks(ticks))
        .join(stored_ticks, [*TICK_KEY], "left")
        .join(logged_versions, [*TICK_KEY, "stored"], "left")
    )
    is_overdue = (
        F.col("trade_timestamp") <= store.agg(F.max("trade_timestamp")).scalar()
    )
    status = (
        F.when(
            F.col("stored").isNull(), F.when(is_overdue, "lost").otherwise("pending")
        )
        .when(F.col("stored") == F.col("latest"), "current")
        .when(F.col("was_logged"), "stale")
        .otherwise("foreign")
    )
    return joined.select(
        *TICK_KEY,
        status.alias("status"),
        F.col("latest.trade_price").alias("log_price"),
        F.col("stored.trade_price").alias("store_price"),
    )


def summarize_merge(
    store: DataFrame, replaced: DataFrame, written: DataFrame
) -> DataFrame:
    """Count ticks and markets per day of `store`, and the ticks a merge inserted or updated.

    `replaced` and `written` hold the ticks of the rewritten days before and after the merge.
    """
    trade_day = epoch_ms_to_date(F.col("trade_timestamp")).alias("trade_day")
    previous_values = replaced.select(
        *TICK_KEY, F.struct(*TICK_VALUE_COLUMNS).alias("before")
    )
    change_counts = (
        written.join(previous_values, list(TICK_KEY), "left")
        .groupBy(trade_day)
        .agg(
            F.count_if(F.col("before").isNull()).alias("inserted"),
            F.count_if(F.col("before") != F.struct(*TICK_VALUE_COLUMNS)).alias(
                "updated"
            ),
        )
    )
    tick_counts = store.groupBy(trade_day, "code").count()

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    return (
        tick_counts.unionByName(change_counts, allowMissingColumns=True)
        .groupBy("trade_day")
        .agg(
            sum_or_zero("count").alias("ticks"),
            sum_or_zero("inserted").alias("inserted"),
            sum_or_zero("updated").alias("updated"),
            (
                sum_or_zero("count") - sum_or_zero("inserted") - sum_or_zero("updated")
            ).alias("unchanged"),
            F.count("code").alias("markets"),
        )
    )


def compute_latency_percentiles(messages: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate exchange-to-log latency percentiles per partition and day.

    For n values, the rank error of a percentile is at most n / `accuracy`.
    """
    latencies = parse_ticks(messages).select(
        *MESSAGE_KEY,
        to_utc_date("logged_at").alias("log_day"),
        F.try_subtract(F.unix_millis("logged_at"), "timestamp").alias("delay"),
    )
    fractions = [percentile / 100 for percentile in LATENCY_PERCENTS]
    quantiles = F.percentile_approx("delay", fractions, accuracy)
    return (
        latencies.distinct()
        .groupBy("partition_id", "log_day")
        .agg(
            F.count("*").alias("messages"),
            *(
                quantiles[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(LATENCY_PERCENTS)
            ),
            F.max("delay").alias("max_ms"),
        )
    )
