"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
INSTANT = TimestampType()
AMOUNT = DecimalType(38, 18)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Concatenate the schemas in `parts` and append `columns` as nullable fields."""
    base_fields = [field for schema in parts for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A single play, with the field names posted by the front end. Analyses lowercase these names.
PLAY_SCHEMA = build_schema(
    userName=TEXT,
    coins=TEXT,
    remainingTime_1=LONG,
    remainingTime_2=LONG,
    remainingTime_3=LONG,
    userSellTime_1=TEXT,
    userSellTime_2=TEXT,
    userSellTime_3=TEXT,
    leverage=LONG,
    aiRecommend_1=FLAG,
    aiRecommend_2=FLAG,
    balance=DOUBLE,
)
LANDED_PLAY_SCHEMA = build_schema(
    build_schema(play_id=LONG, received_at=INSTANT), PLAY_SCHEMA
)
POST_SCHEMA = build_schema(post_id=LONG, received_at=INSTANT, body=TEXT)
POSTED_PLAY_SCHEMA = build_schema(
    build_schema(post_id=LONG, received_at=INSTANT), PLAY_SCHEMA
)
# A landing folder may contain both formats; each play then has either a play_id or a post_id.
LANDED_OR_POSTED_PLAY_SCHEMA = build_schema(LANDED_PLAY_SCHEMA, post_id=LONG)
LANDING_FILE_SCHEMA = build_schema(
    file_path=TEXT, modified_at=INSTANT, file_bytes=BinaryType()
)

# Ticker fields published by the exchange for a trade.
TICKER_SCHEMA = build_schema(
    code=TEXT,
    opening_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    trade_price=DOUBLE,
    prev_closing_price=DOUBLE,
    change=TEXT,
    change_price=DOUBLE,
    change_rate=DOUBLE,
    trade_volume=DOUBLE,
    ask_bid=TEXT,
    trade_timestamp=LONG,
    timestamp=LONG,
    stream_type=TEXT,
)
FRAME_SCHEMA = build_schema(
    build_schema(frame_id=LONG, received_at=INSTANT), TICKER_SCHEMA
)
MESSAGE_METADATA_SCHEMA = build_schema(
    partition_id=LONG, msg_offset=LONG, logged_at=INSTANT
)
MESSAGE_SCHEMA = build_schema(MESSAGE_METADATA_SCHEMA, payload=TEXT)

# The subset of ticker fields persisted in the price store, with amounts as exact decimals.
TICK_SCHEMA = build_schema(
    code=TEXT,
    trade_timestamp=LONG,
    timestamp=LONG,
    high_price=AMOUNT,
    low_price=AMOUNT,
    trade_price=AMOUNT,
    change=TEXT,
    change_price=AMOUNT,
    change_rate=AMOUNT,
)

FETCH_SCHEMA = build_schema(fetch_id=LONG, fetched_at=INSTANT, body=TEXT)
MARKET_SCHEMA = build_schema(
    market=TEXT,
    korean_name=TEXT,
    english_name=TEXT,
    market_warning=FLAG,
    price_fluctuations=FLAG,
    trading_volume_soaring=FLAG,
    deposit_amount_soaring=FLAG,
    global_price_differences=FLAG,
    concentration_of_small_accounts=FLAG,
)
