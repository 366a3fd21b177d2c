"""DuckDB SQL for the expected output of each streaming job once all input is processed."""

from tickplay.queries.players_sql import build_profiles_sql
from tickplay.queries.report_sql import build_report_sql
from tickplay.queries.shared_sql import (
    ACCEPTED_POSTS_CTE,
    ALLOWED_CODES,
    DECODED_MESSAGES_CTES,
    ALL_DELIVERIES_CTES,
    DEDUPLICATED_PLAYS_CTES,
    LOG_ORDER_DESC,
    LOG_ORDER,
    LANDED_AND_POSTED_PLAYS_CTES,
    PARSE_LANDED_CTE,
    TICK_COLUMNS,
    TICK_VALUE_COLUMNS,
)

_POSTED = (
    f"{ACCEPTED_POSTS_CTE}, landed AS (SELECT * FROM accepted), {PARSE_LANDED_CTE}"
)
_LIVE_FRAMES = """
live AS (
    SELECT * FROM ticker_feed
    WHERE stream_type = 'REALTIME' AND code IS NOT NULL
        AND isfinite(trade_price) AND trade_price > 0
)"""
_AMOUNTS = "COLUMNS('^(high_price|low_price|trade_price|change_price|change_rate)$')"

PLAY_LANDING_STREAM = f"WITH {ACCEPTED_POSTS_CTE} SELECT * FROM accepted"

PLAY_POSTS_TO_REPORT = build_report_sql(f"""
{ACCEPTED_POSTS_CTE},
landed AS (SELECT * FROM game_plays UNION ALL BY NAME SELECT * FROM accepted), {PARSE_LANDED_CTE}
""")

PLAY_POSTS_TO_PROFILES = build_profiles_sql(
    LANDED_AND_POSTED_PLAYS_CTES,
    "is_posted, play_id",
    "count(*) FILTER (is_posted) AS new_plays,",
)

PLAY_REPORT_STREAM = build_report_sql(ALL_DELIVERIES_CTES, with_top=False)

LIVE_LEADERBOARD_STREAM = f"""
WITH {ACCEPTED_POSTS_CTE},
best AS (
    SELECT *, count(*) OVER (PARTITION BY username) AS plays
    FROM accepted WHERE username IS NOT NULL AND isfinite(balance)
    QUALIFY row_number()
        OVER (PARTITION BY username ORDER BY balance DESC, received_at, post_id) = 1
)
SELECT CAST(row_number() OVER (ORDER BY balance DESC, received_at, post_id) AS INTEGER) AS position,
    username, post_id, balance, plays
FROM best QUALIFY position <= 100
"""

TRENDING_COINS_STREAM = f"""
WITH {DEDUPLICATED_PLAYS_CTES},
picks AS (
    SELECT coin, time_bucket(INTERVAL 15 MINUTES, timezone('UTC', received_at))
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT received_at, unnest(coin_set) AS coin FROM parsed)
)
SELECT window_start, CAST(row_number() OVER (
        PARTITION BY window_start ORDER BY count(*) DESC, coin) AS INTEGER) AS position,
    coin, count(*) AS plays
FROM picks GROUP BY window_start, coin QUALIFY position <= 5
"""

COIN_DEMAND_PRICE_STREAM = f"""
WITH {_POSTED}, {_LIVE_FRAMES},
demand AS (
    SELECT time_bucket(INTERVAL 10 MINUTES, timezone('UTC', received_at)) AS window_start, coin,
        count(*) AS plays
    FROM (SELECT received_at, unnest(coin_set) AS coin FROM parsed) GROUP BY window_start, coin
),
supply AS (
    SELECT time_bucket(INTERVAL 10 MINUTES, timezone('UTC', received_at)) AS window_start,
        code AS coin, count(*) AS trades,
        last(trade_price ORDER BY received_at, frame_id) AS last_price
    FROM live GROUP BY window_start, code
)
SELECT window_start, coin, plays, coalesce(trades, 0) AS trades, last_price
FROM demand LEFT JOIN supply USING (window_start, coin)
"""

TICK_FIRST_WINS_STREAM = f"""
WITH {DECODED_MESSAGES_CTES}
SELECT {TICK_COLUMNS} FROM tick_store
UNION ALL
SELECT {TICK_COLUMNS} FROM ticks ANTI JOIN tick_store USING (code, trade_timestamp)
QUALIFY row_number() OVER (PARTITION BY code, trade_timestamp ORDER BY {LOG_ORDER}) = 1
"""

TICK_LAST_WINS_STREAM = f"""
WITH {DECODED_MESSAGES_CTES},
latest AS (
    SELECT {TICK_COLUMNS} FROM ticks WHERE code IN {ALLOWED_CODES}
    QUALIFY row_number() OVER (PARTITION BY code, trade_timestamp ORDER BY {LOG_ORDER_DESC}) = 1
)
SELECT * FROM latest
UNION ALL
SELECT {TICK_COLUMNS} FROM tick_store ANTI JOIN latest USING (code, trade_timestamp)
"""

TICK_FEED_TO_STORE = f"""
WITH exact AS (
    SELECT frame_id, received_at, code, trade_timestamp, "timestamp", change,
        TRY_CAST(CAST({_AMOUNTS} AS VARCHAR) AS DECIMAL(38, 18))
    FROM ticker_feed
)
SELECT {TICK_COLUMNS} FROM exact
WHERE code IN {ALLOWED_CODES} AND trade_timestamp IS NOT NULL AND "timestamp" IS NOT NULL
    AND {_AMOUNTS} IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY code, trade_timestamp ORDER BY received_at DESC, frame_id DESC) = 1
"""

TICK_MARKET_ROUTING_STREAM = f"""
WITH {DECODED_MESSAGES_CTES}
SELECT partition_id, msg_offset, code, trade_timestamp, trade_price,
    CASE WHEN market IS NULL THEN 'unknown' WHEN market_warning THEN 'warned' ELSE 'clear' END
        AS route,
    english_name,
    CASE WHEN market IS NOT NULL THEN CAST(len([flag FOR flag IN [
        price_fluctuations, trading_volume_soaring, deposit_amount_soaring,
        global_price_differences, concentration_of_small_accounts
    ] IF flag]) AS INTEGER) END AS cautions
FROM ticks LEFT JOIN market_codes ON code = market
"""

LATEST_QUOTES_STREAM = f"""
WITH {DECODED_MESSAGES_CTES}
SELECT {TICK_COLUMNS} FROM ticks
QUALIFY row_number() OVER (PARTITION BY code ORDER BY trade_timestamp DESC, {LOG_ORDER_DESC}) = 1
"""

PRICE_CANDLES_STREAM = f"""
WITH {DECODED_MESSAGES_CTES},
latest AS (
    SELECT * FROM ticks
    QUALIFY row_number() OVER (PARTITION BY code, trade_timestamp ORDER BY {LOG_ORDER_DESC}) = 1
)
SELECT code, date_trunc('minute', epoch_ms(trade_timestamp)) AS minute_start,
    first(trade_price ORDER BY trade_timestamp) AS open_price, max(trade_price) AS high_price,
    min(trade_price) AS low_price, last(trade_price ORDER BY trade_timestamp) AS close_price,
    count(*) AS ticks
FROM latest WHERE trade_price > 0 GROUP BY code, minute_start
"""

PRICE_JUMP_ALERTS_STREAM = f"""
WITH {_LIVE_FRAMES}
SELECT frame_id, code, received_at,
    lag(trade_price) OVER (PARTITION BY code ORDER BY received_at, frame_id) AS previous_price,
    trade_price, trade_price / previous_price AS price_ratio
FROM live QUALIFY price_ratio > 1.02 OR price_ratio < 0.98
"""

TICK_STORE_CHANGES_STREAM = f"""
WITH {DECODED_MESSAGES_CTES},
met AS (
    SELECT *, row({TICK_VALUE_COLUMNS}) AS content,
        lag(content) OVER history AS old_content, lag(trade_price) OVER history AS old_price
    FROM (FROM tick_store UNION ALL BY NAME FROM ticks WHERE code IN {ALLOWED_CODES})
    WINDOW history AS (
        PARTITION BY code, trade_timestamp ORDER BY logged_at IS NOT NULL, {LOG_ORDER})
)
SELECT partition_id, msg_offset,
    CASE WHEN old_price IS NULL THEN 'insert' ELSE 'update' END AS operation,
    row_number() OVER (PARTITION BY code, trade_timestamp ORDER BY {LOG_ORDER}) AS revision,
    old_price, {TICK_COLUMNS}
FROM met WHERE logged_at IS NOT NULL AND content IS DISTINCT FROM old_content
"""
