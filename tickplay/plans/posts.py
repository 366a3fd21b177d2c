"""Decode raw front-end posts into typed plays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tickplay.functions.json_text import parse_strict, string_value, unescape_surrogates
from tickplay.operators.shaping import with_columns_evaluated_once
from tickplay.sources.schemas import PLAY_SCHEMA, POST_SCHEMA, TEXT, build_schema

QUARANTINED_POST_SCHEMA = build_schema(POST_SCHEMA, reason=TEXT)


def decode_posts(posts: DataFrame) -> DataFrame:
    """Parse each post into the twelve play columns, or set `reason` if its body is not a JSON object.

    Field names are case-sensitive. String columns take the value of a JSON string, or the compact
    JSON text of any other type, so coins and sells may be nested or JSON-encoded strings. Other
    columns are null unless the field has the expected JSON type. Only rejected posts keep `body`.
    """
    parsed = with_columns_evaluated_once(
        posts, play=parse_strict("body", PLAY_SCHEMA.simpleString())
    )
    is_rejected = F.col("play").isNull()
    reason = F.when(F.length("body") > 0, "not_an_object").otherwise("empty_body")
    return parsed.select(
        "post_id",
        "received_at",
        *(
            _extract_json_field(field).alias(field.name.lower())
            for field in PLAY_SCHEMA
        ),
        F.when(is_rejected, reason).alias("reason"),
        F.when(is_rejected, F.col("body")).alias("body"),
    )


def get_accepted_plays(decoded: DataFrame) -> DataFrame:
    """Return the posts that were successfully decoded into plays."""
    return decoded.filter(F.col("reason").isNull()).drop("reason", "body")


def get_rejected_posts(decoded: DataFrame) -> DataFrame:
    """Return the posts that failed to decode, with their raw body and rejection reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        QUARANTINED_POST_SCHEMA.names
    )


def _extract_json_field(field: StructField) -> Column:
    value = F.col("play")[field.name]
    if field.dataType != TEXT:
        return value
    # Reparse to check the field's JSON type only in the rare case of an escaped surrogate.
    raw_variant = parse_strict("body", f"struct<{field.name}: variant>")[field.name]
    unescaped = F.coalesce(string_value(raw_variant), unescape_surrogates(value))
    return F.when(value.contains(r"\uD"), unescaped).otherwise(value)
