"""Encoding of ticker frames as log messages, and decoding of those messages for consumers."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickplay.functions.json_text import get_member_type, parse_strict, quote_numbers
from tickplay.functions.numbers import (
    parse_decimal,
    finite_or_null,
    integer_of,
    format_whole_double,
)
from tickplay.operators.picking import first_per_key, last_per_key
from tickplay.sources.schemas import (
    AMOUNT,
    DOUBLE,
    FLAG,
    LONG,
    MESSAGE_METADATA_SCHEMA,
    TEXT,
    TICK_SCHEMA,
    TICKER_SCHEMA,
    build_schema,
)

# Markets available in the game; also the upsert consumer's default allowlist.
GAME_MARKETS = (
    "KRW-BIGTIME",
    "KRW-BTC",
    "KRW-DOGE",
    "KRW-ETH",
    "KRW-SOL",
    "KRW-SUI",
    "KRW-SXP",
    "KRW-UXLINK",
    "KRW-XRP",
)

TICK_KEY = ("code", "trade_timestamp")
TICK_VALUE_COLUMNS = tuple(name for name in TICK_SCHEMA.names if name not in TICK_KEY)
MESSAGE_KEY = ("partition_id", "msg_offset")
LOG_ORDER = ("logged_at", *MESSAGE_KEY)
LOGGED_TICK_SCHEMA = build_schema(MESSAGE_METADATA_SCHEMA, TICK_SCHEMA)
TICK_WRITE_SCHEMA = build_schema(LOGGED_TICK_SCHEMA, overwrites=FLAG)
REJECT_SCHEMA = build_schema(MESSAGE_METADATA_SCHEMA, reason=TEXT, payload=TEXT)

_DOUBLE_FIELDS = tuple(
    field.name for field in TICKER_SCHEMA if field.dataType == DOUBLE
)
_AMOUNT_FIELDS = tuple(field.name for field in TICK_SCHEMA if field.dataType == AMOUNT)
_TIMESTAMP_FIELDS = tuple(field.name for field in TICK_SCHEMA if field.dataType == LONG)
# Parse numbers directly as decimals to avoid losing precision through a double.
_PARSE_TYPES = {TEXT: "string", LONG: "decimal(38, 19)", AMOUNT: AMOUNT.simpleString()}
_TYPED_PAYLOAD_DDL = (
    f"struct<{', '.join(f'{f.name}: {_PARSE_TYPES[f.dataType]}' for f in TICK_SCHEMA)}>"
)
_STRING_PAYLOAD_DDL = (
    f"struct<{', '.join(f'{name}: string' for name in TICK_SCHEMA.names)}>"
)
# Matches, after a field name, a string value or a number with an exponent of three or more digits.
_NON_CANONICAL_VALUE_PATTERN = r'"\s*+:\s*+(?:"|[-\d.]*+[eE][-+]?\d{3})'
# Suffixes of the numeric field names. A regex with a literal prefix skips most of the payload,
# so three separate searches are much faster than one with alternation.
_NUMERIC_SUFFIXES = ("_price", "change_rate", "timestamp")
# The JSON parser rejects numbers with more characters than this.
_MAX_NUMBER_LENGTH = 1000


def encode_frames(frames: DataFrame) -> DataFrame:
    """Encode each frame as an unkeyed message with all fourteen ticker fields in its JSON payload.

    Doubles are serialized in their shortest round-trip representation, so that 0.1 is stored as
    0.1. Nulls, NaN and infinities become JSON null.
    """
    fields = [
        finite_or_null(name).alias(name) if name in _DOUBLE_FIELDS else name
        for name in TICKER_SCHEMA.names
    ]
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return frames.select(
        "frame_id",
        "received_at",
        F.lit(None).cast("string").alias("message_key"),
        _normalize_large_doubles(payload).alias("payload"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages into the nine tick columns, with a rejection `reason` if invalid.

    A valid payload is a JSON object with a non-empty string `code`, a `change` that is a string
    or null, and seven numbers or numeric strings that fit their column types. Timestamps are
    truncated toward zero and amounts are rounded half up. `reason` is `not_an_object` or the name
    of the first invalid field. Only rejected messages keep their payload.
    """
    decoded = messages.select("*", _decode_payload())
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    return decoded.select(
        *LOGGED_TICK_SCHEMA.names, "reason", rejected_payload.alias("payload")
    )


def get_valid_ticks(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation, with their log position."""
    return decoded.filter(F.col("reason").isNull()).select(LOGGED_TICK_SCHEMA.names)


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that failed validation, with the reason and raw payload."""
    return decoded.filter(F.col("reason").isNotNull()).select(REJECT_SCHEMA.names)


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Parse `messages` into valid ticks, without deduplicating redeliveries."""
    return get_valid_ticks(decode_messages(messages))


def filter_markets(
    ticks: DataFrame, markets: Sequence[str] | DataFrame = GAME_MARKETS
) -> DataFrame:
    """Filter ticks by an allowlist: a short list of codes or a DataFrame with a `market` column."""
    if isinstance(markets, DataFrame):
        return ticks.join(
            markets.select("market"), F.col("code") == F.col("market"), "left_semi"
        )
    return ticks.filter(F.col("code").isin(list(markets)))


def first_wins(ticks: DataFrame) -> DataFrame:
    """Return the earliest tick for each key, in log order."""
    return first_per_key(ticks, TICK_KEY, LOG_ORDER)


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Return the latest tick for each key, in log order."""
    return last_per_key(ticks, TICK_KEY, LOG_ORDER)


def with_write_mode(ticks: DataFrame, overwrite: bool) -> DataFrame:
    """Mark ticks as upserts, which replace a stored tick, or as inserts, which never do."""
    return ticks.withColumn("overwrites", F.lit(overwrite))


def surviving_writes(writes: DataFrame) -> DataFrame:
    """Resolve `writes` to one row per key: the last upsert, or the first tick if there is none.

    Ticks with no log position predate the log and are treated as the earliest.
    """
    is_upsert = F.col("overwrites").eqNullSafe(True)
    log_position = [F.unix_micros("logged_at"), *map(F.col, MESSAGE_KEY)]
    sort_keys = [
        F.when(is_upsert, F.bitwise_not(column)).otherwise(column)
        for column in log_position
    ]
    return first_per_key(writes, TICK_KEY, [~is_upsert, *sort_keys])


def newest_per_market(ticks: DataFrame) -> DataFrame:
    """Return the latest trade for each market, using its most recently logged version."""
    return last_per_key(ticks, ["code"], ["trade_timestamp", *LOG_ORDER])


@cache
def _decode_payload() -> Column:
    """Build the decoding expression once for all batches; a generator isn't inlined into filters."""
    return F.inline(
        F.transform(F.array(_parse_payload_fields(F.col("payload"))), _validate_tick)
    )


def _parse_payload_fields(payload: Column) -> Column:
    """Parse the nine tick fields, with null for invalid numbers; return null for a non-object.

    Spark's built-in conversion is correct for nearly all payloads, but it strips commas from
    strings, stalls on huge exponents, and rounds up long runs of nines. Payloads that could hit
    these cases fall back to parsing the fields as strings, then validating and converting each one.
    """

    def convert_numeric_fields(raw_fields: Column) -> Column:
        amounts, timestamps = (
            F.array(*(raw_fields[name] for name in names))
            for names in (_AMOUNT_FIELDS, _TIMESTAMP_FIELDS)
        )
        return F.struct(
            raw_fields.alias("texts"),
            F.transform(amounts, lambda text: parse_decimal(text, AMOUNT)).alias(
                "amounts"
            ),
            F.transform(timestamps, integer_of).alias("times"),
        )

    def build_typed_struct(converted: Column) -> Column:
        numeric_fields = {
            name: converted.amounts[i] for i, name in enumerate(_AMOUNT_FIELDS)
        }
        numeric_fields |= {
            name: converted.times[i] for i, name in enumerate(_TIMESTAMP_FIELDS)
        }
        fields = [
            numeric_fields.get(name, converted.texts[name])
            for name in TICK_SCHEMA.names
        ]
        return F.when(
            converted.texts.isNotNull(), F.struct(*fields).cast(_TYPED_PAYLOAD_DDL)
        )

    needs_fallback = F.octet_length(payload) > _MAX_NUMBER_LENGTH
    needs_fallback |= payload.contains("\\") | payload.contains("9" * 10)
    for suffix in _NUMERIC_SUFFIXES:
        needs_fallback |= payload.rlike(suffix + _NON_CANONICAL_VALUE_PATTERN)
    parsed_as_strings = F.array(
        parse_strict(quote_numbers(payload), _STRING_PAYLOAD_DDL)
    )
    fallback_result = F.transform(
        F.transform(parsed_as_strings, convert_numeric_fields), build_typed_struct
    )[0]
    return F.when(needs_fallback, fallback_result).otherwise(
        parse_strict(payload, _TYPED_PAYLOAD_DDL)
    )


def _validate_tick(sent: Column) -> Column:
    """Cast a parsed payload to the tick schema and add a rejection `reason` if it is invalid."""

    def has_type(name: str, *types: str) -> Column:
        return (
            get_member_type("payload", name, sent[name]).isin(*types).eqNullSafe(True)
        )

    values = {
        field.name: sent[field.name].try_cast(field.dataType) for field in TICK_SCHEMA
    }
    violations = {name: value.isNull() for name, value in values.items()}
    violations["code"] = ~has_type("code", "STRING") | (sent["code"] == "")
    violations["change"] = ~has_type("change", "STRING", "VOID")
    reasons = [F.when(is_invalid, name) for name, is_invalid in violations.items()]
    values["reason"] = F.coalesce(F.when(sent.isNull(), "not_an_object"), *reasons)
    return F.struct(*(value.alias(name) for name, value in values.items()))


def _normalize_large_doubles(payload: Column) -> Column:
    """Reformat storable doubles beyond 2^53, which Java before 19 may print with extra digits."""

    def reformat_field(json_text: Column, field: Column) -> Column:
        key_prefix, value = field["key"], field["value"]
        original = F.concat(key_prefix, value.cast("string"))
        reformatted = F.replace(
            json_text, original, F.concat(key_prefix, format_whole_double(value))
        )
        return F.when(F.abs(value).between(2**53, 1e20), reformatted).otherwise(
            json_text
        )

    key_prefixes = F.lit([f'"{name}":' for name in _DOUBLE_FIELDS]).alias("key")
    return F.aggregate(
        F.arrays_zip(key_prefixes, F.array(*_DOUBLE_FIELDS).alias("value")),
        payload,
        reformat_field,
    )
