"""DuckDB common table expressions (CTEs) shared by the other `_sql` modules.

The definitions are kept as simple as possible and share no logic with the Spark code.
"""

ALLOWED_CODES = """('KRW-BIGTIME', 'KRW-BTC', 'KRW-DOGE', 'KRW-ETH', 'KRW-SOL', 'KRW-SUI',
    'KRW-SXP', 'KRW-UXLINK', 'KRW-XRP')"""
TICK_VALUE_COLUMNS = (
    '"timestamp", high_price, low_price, trade_price, change, change_price, change_rate'
)
TICK_COLUMNS = f"code, trade_timestamp, {TICK_VALUE_COLUMNS}"
LOG_ORDER = "logged_at, partition_id, msg_offset"
LOG_ORDER_DESC = "logged_at DESC, partition_id DESC, msg_offset DESC"

# `parsed`: `landed` plus the play date and the coins and sells parsed from JSON.
PARSE_LANDED_CTE = """
parsed AS (
    SELECT *,
        CAST(timezone('UTC', received_at) AS DATE) AS play_day,
        CASE WHEN isfinite(balance) THEN balance END AS finite_balance,
        CASE WHEN json_type(TRY_CAST(coins AS JSON)) = 'ARRAY'
            THEN json_extract_string(TRY_CAST(coins AS JSON), '$[*]') ELSE [] END AS coin_list,
        list_distinct(coin_list) AS coin_set,
        list_transform(
            [TRY_CAST(userselltime_1 AS JSON), TRY_CAST(userselltime_2 AS JSON),
             TRY_CAST(userselltime_3 AS JSON)],
            lambda sell, slot: {
                'slot': CAST(slot AS INTEGER),
                'coin': json_extract_string(sell, '$.coin'),
                'sell_time': CASE WHEN json_type(sell, '$.time') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract_string(sell, '$.time') AS INTEGER) END
            }) AS sells
    FROM landed
)"""
ALL_DELIVERIES_CTES = f"landed AS (SELECT * FROM game_plays), {PARSE_LANDED_CTE}"
DEDUPLICATED_PLAYS_CTES = (
    f"landed AS (SELECT DISTINCT ON (play_id) * FROM game_plays), {PARSE_LANDED_CTE}"
)

# `flagged`: `parsed` plus the 90th percentile balance and a flag for rows at or above it.
TOP_BALANCE_FLAG_CTES = """
cut AS (
    SELECT max(balance) AS threshold FROM (
        SELECT balance FROM parsed WHERE NOT isnan(balance)
        QUALIFY row_number() OVER (ORDER BY balance) = (9 * count(*) OVER () + 9) // 10)
),
flagged AS (
    SELECT *, (SELECT threshold FROM cut) AS threshold,
        coalesce(balance >= (SELECT threshold FROM cut), false) AS is_top
    FROM parsed
)"""


def _typed_json_field(name: str, json_types: str, sql_type: str) -> str:
    cast_expr = f"TRY_CAST(json_extract_string(doc, '$.{name}') AS {sql_type})"
    has_type = f"json_type(doc, '$.{name}') IN ({json_types})"
    return f"CASE WHEN {has_type} THEN {cast_expr} END AS {name.lower()}"


def _json_integer_field(name: str) -> str:
    return _typed_json_field(name, "'BIGINT', 'UBIGINT'", "BIGINT")


def _json_text_field(name: str) -> str:
    return f"json_extract_string(doc, '$.{name}') AS {name.lower()}"


# `accepted`: one play per post whose body is a JSON object.
ACCEPTED_POSTS_CTE = f"""
accepted AS (
    SELECT post_id, received_at, {_json_text_field("userName")}, {_json_text_field("coins")},
        {_json_integer_field("remainingTime_1")}, {_json_integer_field("remainingTime_2")}, {_json_integer_field("remainingTime_3")},
        {_json_text_field("userSellTime_1")}, {_json_text_field("userSellTime_2")}, {_json_text_field("userSellTime_3")},
        {_json_integer_field("leverage")},
        {_typed_json_field("aiRecommend_1", "'BOOLEAN'", "BOOLEAN")},
        {_typed_json_field("aiRecommend_2", "'BOOLEAN'", "BOOLEAN")},
        {_typed_json_field("balance", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")}
    FROM (SELECT DISTINCT ON (post_id) *, TRY_CAST(body AS JSON) AS doc FROM play_posts)
    WHERE json_type(doc) = 'OBJECT'
)"""

# `parsed`: deduplicated historical plays and accepted posts, distinguished by `is_posted`.
LANDED_AND_POSTED_PLAYS_CTES = f"""{ACCEPTED_POSTS_CTE},
landed AS (
    SELECT DISTINCT ON (play_id) *, false AS is_posted FROM game_plays
    UNION ALL BY NAME SELECT *, post_id AS play_id, true AS is_posted FROM accepted
), {PARSE_LANDED_CTE}"""


def _raw_json_number(name: str) -> str:
    """Build SQL that extracts a JSON field as a decimal from the raw payload text.

    Uses a regex because DuckDB's JSON functions would round the value to a double.
    """
    number_pattern = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
    field_pattern = rf'"{name}"\s*:\s*({number_pattern}|"{number_pattern}")\s*[,}}]'
    return f"""TRY_CAST(trim(regexp_extract(payload, '{field_pattern}', 1), '"') AS DECIMAL(38, 18))"""


# `messages`: deduplicated, typed messages, with a rejection reason if invalid.
# `ticks`: the valid messages.
DECODED_MESSAGES_CTES = f"""
typed AS (
    SELECT DISTINCT ON (partition_id, msg_offset) *, TRY_CAST(payload AS JSON) AS doc,
        {_json_text_field("code")}, {_json_text_field("change")},
        TRY_CAST(trunc({_raw_json_number("trade_timestamp")}) AS BIGINT) AS trade_timestamp,
        TRY_CAST(trunc({_raw_json_number("timestamp")}) AS BIGINT) AS "timestamp",
        {_raw_json_number("high_price")} AS high_price,
        {_raw_json_number("low_price")} AS low_price,
        {_raw_json_number("trade_price")} AS trade_price,
        {_raw_json_number("change_price")} AS change_price,
        {_raw_json_number("change_rate")} AS change_rate
    FROM tick_messages
),
messages AS (
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
        WHEN json_type(doc, '$.code') IS DISTINCT FROM 'VARCHAR' OR code = '' THEN 'code'
        WHEN trade_timestamp IS NULL THEN 'trade_timestamp'
        WHEN "timestamp" IS NULL THEN 'timestamp'
        WHEN high_price IS NULL THEN 'high_price'
        WHEN low_price IS NULL THEN 'low_price'
        WHEN trade_price IS NULL THEN 'trade_price'
        WHEN coalesce(json_type(doc, '$.change'), '') NOT IN ('VARCHAR', 'NULL') THEN 'change'
        WHEN change_price IS NULL THEN 'change_price'
        WHEN change_rate IS NULL THEN 'change_rate' END AS reason
    FROM typed
),
ticks AS (
    SELECT partition_id, msg_offset, logged_at, {TICK_COLUMNS} FROM messages WHERE reason IS NULL
)"""

# `priced`: stored ticks with a positive trade price.
PRICED_TICKS_CTE = """
priced AS (
    SELECT code, trade_timestamp, trade_price,
        CAST(CAST(trade_price AS VARCHAR) AS DOUBLE) AS price,
        epoch_ms(trade_timestamp) AS traded_at,
        CAST(epoch_ms(trade_timestamp) AS DATE) AS trade_day
    FROM tick_store WHERE trade_price > 0
)"""
