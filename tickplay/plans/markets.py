"""Market list transforms: flatten fetched documents, build version history and detect table drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickplay.functions.json_text import is_string_or_null, parse_strict, string_value
from tickplay.functions.numbers import ceil_div, floor_div
from tickplay.functions.times import HOUR_MS, period_index
from tickplay.operators.joins import as_of_join
from tickplay.operators.picking import last_per_key
from tickplay.operators.sequences import with_lag, with_running_total
from tickplay.operators.shaping import with_columns_evaluated_once
from tickplay.session import materialize
from tickplay.sources.schemas import MARKET_SCHEMA

NAME_COLUMNS = ("korean_name", "english_name")
MARKET_VALUE_COLUMNS = tuple(name for name in MARKET_SCHEMA.names if name != "market")
# Each of these columns maps to the upper-case field of the same name in market_event.caution.
CAUTION_COLUMNS = tuple(
    name
    for name in MARKET_VALUE_COLUMNS
    if name not in (*NAME_COLUMNS, "market_warning")
)
FEED_ORDER = ("fetched_at", "fetch_id", "position")

_FETCH_LOOKBACK_SIZES = (8, 256)
_CAUTION_TYPE = (
    f"struct<{', '.join(f'{name.upper()}: variant' for name in CAUTION_COLUMNS)}>"
)
_BODY_TYPE = (
    "array<struct<market: variant, korean_name: variant, english_name: variant, "
    f"market_event: struct<warning: variant, caution: {_CAUTION_TYPE}>>>"
)


def validate_fetches(feed: DataFrame) -> DataFrame:
    """Parse each fetch into `elements` and set `reason` if it fails validation.

    Validation is all-or-nothing. The body must be a JSON array of objects, each with a string
    `market` and with both name fields either string or null.
    """
    parsed = with_columns_evaluated_once(
        feed, elements=parse_strict("body", _BODY_TYPE)
    )

    def validate_element(element: Column, index: Column) -> Column:
        invalid_field = F.coalesce(
            F.when(string_value(element["market"]).isNull(), "market"),
            *(F.when(~is_string_or_null(element[name]), name) for name in NAME_COLUMNS),
        )
        return F.concat(
            F.lit("element "),
            (index + 1).cast("string"),
            F.lit(" lacks "),
            invalid_field,
        )

    first_error = F.get(F.array_compact(F.transform("elements", validate_element)), 0)
    reason = F.when(F.col("elements").isNull(), "not an array of objects").otherwise(
        first_error
    )
    return with_columns_evaluated_once(parsed, reason=reason)


def listings(validated_fetches: DataFrame) -> DataFrame:
    """Return one typed row per element of a valid fetch, and one row with `reason` per invalid fetch.

    A flag is false if it or its parent is missing, and null if it is present but not a boolean.
    """
    valid_elements = F.when(F.col("reason").isNull(), F.col("elements"))
    exploded = validated_fetches.select(
        "fetch_id",
        "fetched_at",
        "reason",
        F.posexplode_outer(valid_elements).alias("index", "element"),
    )
    event = F.col("element.market_event")
    flags = {"market_warning": event["warning"]}
    flags |= {name: event["caution"][name.upper()] for name in CAUTION_COLUMNS}
    return exploded.select(
        "fetch_id",
        (F.col("index") + 1).alias("position"),
        "fetched_at",
        *(
            F.col("element")[name].cast("string").alias(name)
            for name in ("market", *NAME_COLUMNS)
        ),
        *(_parse_flag(field).alias(name) for name, field in flags.items()),
        "reason",
    )


def filter_valid_listings(rows: DataFrame) -> DataFrame:
    """Filter the output of `listings` to rows that describe a market."""
    return rows.filter(F.col("position").isNotNull()).drop("reason")


def unusable_fetches(rows: DataFrame) -> DataFrame:
    """Filter the output of `listings` to fetches that failed validation."""
    return rows.filter(F.col("reason").isNotNull()).select(
        "fetch_id", "fetched_at", "reason"
    )


def flatten(feed: DataFrame) -> DataFrame:
    """Flatten the feed into one typed row per element of each valid fetch."""
    return filter_valid_listings(listings(validate_fetches(feed)))


def latest_listings(rows: DataFrame) -> DataFrame:
    """Return the latest listing per market. Rows without fetch metadata count as oldest."""
    return last_per_key(rows, ["market"], FEED_ORDER)


def history(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each market's names and flags, with numbered versions."""
    per_fetch = last_per_key(flatten(feed), ["market", "fetch_id"], ["position"])
    changes = materialize(
        _filter_changed_listings(per_fetch, MARKET_VALUE_COLUMNS), "market-versions"
    )
    hour = period_index("fetched_at", HOUR_MS)
    versioned = with_running_total(changes, ["market"], FEED_ORDER, hour, F.lit(1))
    newest_first = [F.desc(name) for name in FEED_ORDER]
    return with_lag(versioned, ["market"], newest_first, hour, ["fetched_at"]).select(
        "market",
        F.col("running").cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.col("previous.fetched_at").alias("valid_to"),
        *MARKET_VALUE_COLUMNS,
    )


def detect_table_drift(feed: DataFrame, table: DataFrame) -> DataFrame:
    """Compare the latest valid fetch with `table` and return new, changed and delisted markets."""
    fetch_id = _find_latest_valid_fetch(feed)
    fetched = latest_listings(flatten(feed.filter(F.col("fetch_id") == fetch_id)))
    incoming = fetched.select("market", F.struct(*MARKET_VALUE_COLUMNS).alias("now"))
    existing = table.select("market", F.struct(*MARKET_VALUE_COLUMNS).alias("before"))
    status = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("now").isNull(), "delisted")
        .when(F.col("before") != F.col("now"), "changed")
    )
    changed_columns = [
        F.when(
            (status == "changed")
            & ~F.col("before")[name].eqNullSafe(F.col("now")[name]),
            name,
        )
        for name in MARKET_VALUE_COLUMNS
    ]
    drift = existing.join(incoming, "market", "full").select(
        "market",
        status.alias("status"),
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        F.lit(fetch_id).cast("bigint").alias("fetch_id"),
    )
    return drift.dropna(subset=["status", "fetch_id"])


def route_ticks(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Enrich ticks with `route` (clear, warned or unknown), `english_name` and a `cautions` count."""
    caution_count = sum(
        F.col(name).eqNullSafe(True).cast("int") for name in CAUTION_COLUMNS
    )
    market_lookup = markets.select(
        F.col("market").alias("code"),
        F.when(F.col("market_warning"), "warned").otherwise("clear").alias("route"),
        "english_name",
        caution_count.alias("cautions"),
    )
    return ticks.join(market_lookup, "code", "left").fillna({"route": "unknown"})


def aggregate_ticks_by_warning_state(ticks: DataFrame, feed: DataFrame) -> DataFrame:
    """Aggregate tick counts and change rates by market and state (warned, clear or unknown).

    States rarely change. Ticks in hours with no state change for their market are pre-aggregated
    before the as-of join, so only a small fraction of the tick store is shuffled.
    """
    warning = F.col("market_warning")
    state = F.when(warning, "warned").when(~warning, "clear").otherwise("unknown")
    states = flatten(feed).select("market", *FEED_ORDER, state.alias("state"))
    # A state takes effect at its fetch time, rounded up to a whole millisecond.
    effective_from = ceil_div(F.unix_micros("fetched_at"), 1000)
    transitions = _filter_changed_listings(states, ["state"]).withColumn(
        "at", effective_from
    )
    transitions = last_per_key(transitions, ["market", "at"], FEED_ORDER)
    transitions = materialize(
        transitions.select(F.col("market").alias("code"), "at", "state"), "states"
    )

    transition_hours = transitions.groupBy(
        "code", floor_div(F.col("at"), HOUR_MS).alias("hour")
    ).count()
    ticks_with_hour = ticks.withColumn(
        "hour", floor_div(F.col("trade_timestamp"), HOUR_MS)
    )
    timestamp_key = F.when(F.col("count").isNotNull(), F.col("trade_timestamp"))
    preaggregated = (
        ticks_with_hour.join(transition_hours, ["code", "hour"], "left")
        .groupBy("code", "hour", timestamp_key.alias("instant"))
        .agg(
            F.min("trade_timestamp").alias("at"),
            F.count("*").alias("ticks"),
            F.sum(F.col("change_rate").cast("double")).alias("sum"),
            F.max("change_rate").alias("max"),
        )
    )
    with_state = as_of_join(
        preaggregated,
        transitions,
        "code",
        "at",
        "state",
        slice_ms=HOUR_MS,
        probe_count=ticks.count(),
    )
    return (
        with_state.fillna({"state": "unknown"})
        .groupBy("code", "state")
        .agg(
            F.sum("ticks").alias("ticks"),
            (F.sum("sum") / F.sum("ticks")).alias("avg_change_rate"),
            F.max("max").alias("max_change_rate"),
        )
    )


def _parse_flag(field: Column) -> Column:
    is_boolean = F.schema_of_variant(field) == "BOOLEAN"
    return F.when(field.isNull(), False).when(is_boolean, field.try_cast("boolean"))


def _filter_changed_listings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep each market's first listing and any whose `columns` differ from the previous listing."""
    hour = period_index("fetched_at", HOUR_MS)
    has_changed = ~F.col("previous").eqNullSafe(F.struct(*columns))
    return with_lag(rows, ["market"], FEED_ORDER, hour, columns, keep=has_changed).drop(
        "previous"
    )


def _find_latest_valid_fetch(feed: DataFrame) -> int | None:
    """Return the latest valid fetch ID, parsing older fetches only if no recent one is valid."""
    sort_key = F.struct("fetched_at", "fetch_id")
    recent = (
        feed.select("fetched_at", "fetch_id")
        .orderBy(sort_key.desc())
        .limit(max(_FETCH_LOOKBACK_SIZES))
    )
    ids = [row.fetch_id for row in recent.collect()]
    for fetches in (
        *(feed.filter(F.col("fetch_id").isin(ids[:n])) for n in _FETCH_LOOKBACK_SIZES),
        feed,
    ):
        valid_fetches = validate_fetches(fetches).filter(F.col("reason").isNull())
        latest_id = valid_fetches.agg(F.max(sort_key)["fetch_id"]).first()[0]
        if latest_id is not None:
            return latest_id
    return None
