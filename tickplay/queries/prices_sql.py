"""DuckDB SQL equivalents of the price queries."""

from tickplay.queries.shared_sql import PRICED_TICKS_CTE

LATEST_QUOTES = """
WITH newest AS (
    SELECT * FROM tick_store
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY trade_timestamp DESC) = 1
)
SELECT coalesce(code, market) AS code, trade_timestamp, trade_price, change, change_rate,
    korean_name, english_name, market_warning, market IS NOT NULL AS listed
FROM newest FULL JOIN market_codes ON newest.code = market
"""

PRICE_CANDLES = f"""
WITH {PRICED_TICKS_CTE}
SELECT code, width_minutes, time_bucket(to_minutes(width_minutes), traded_at) AS period_start,
    first(trade_price ORDER BY trade_timestamp) AS open_price, max(trade_price) AS high_price,
    min(trade_price) AS low_price, last(trade_price ORDER BY trade_timestamp) AS close_price,
    count(*) AS ticks
FROM (SELECT *, unnest([1, 60, 1440]) AS width_minutes FROM priced)
GROUP BY code, width_minutes, period_start
"""

PRICE_CHART_SERIES = f"""
WITH {PRICED_TICKS_CTE},
reach AS (
    SELECT code, date_trunc('minute', traded_at) + to_minutes(step) AS minute_at,
        trade_price AS price, epoch_ms(minute_at) - trade_timestamp AS age_ms
    FROM (SELECT *, unnest(range(16)) AS step FROM priced)
)
SELECT * FROM reach WHERE age_ms BETWEEN 0 AND 899999
QUALIFY row_number() OVER (PARTITION BY code, minute_at ORDER BY age_ms) = 1
"""

PRICE_MOVING_AVERAGE = f"""
WITH {PRICED_TICKS_CTE}
SELECT code, trade_timestamp, count(*) OVER past AS window_ticks, avg(price) OVER past AS avg_price,
    min(trade_price) OVER past AS min_price, max(trade_price) OVER past AS max_price
FROM priced
WINDOW past AS (PARTITION BY code ORDER BY trade_timestamp RANGE 3599999 PRECEDING)
"""

PRICE_EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE {PRICED_TICKS_CTE},
minutes AS MATERIALIZED (
    SELECT code, date_trunc('minute', traded_at) AS minute_start,
        last(trade_price ORDER BY trade_timestamp) AS close_price,
        last(price ORDER BY trade_timestamp) AS price,
        row_number() OVER (PARTITION BY code ORDER BY minute_start) AS step
    FROM priced GROUP BY code, minute_start
),
smoothed AS (
    SELECT *, price AS ema_12, price AS ema_26 FROM minutes WHERE step = 1
    UNION ALL
    SELECT minutes.*, 2 / 13 * minutes.price + 11 / 13 * ema_12,
        2 / 27 * minutes.price + 25 / 27 * ema_26
    FROM smoothed JOIN minutes ON minutes.code = smoothed.code AND minutes.step = smoothed.step + 1
)
SELECT code, minute_start, close_price, ema_12, ema_26 FROM smoothed
"""

DAILY_MARKET_RISK = f"""
WITH {PRICED_TICKS_CTE},
steps AS (
    SELECT *, ln(price / lag(price) OVER in_day) AS step, 1 - price / max(price) OVER in_day AS fall
    FROM priced WINDOW in_day AS (PARTITION BY code, trade_day ORDER BY trade_timestamp)
)
SELECT code, trade_day, count(*) AS ticks, sqrt(coalesce(sum(step * step), 0)) AS volatility,
    max(fall) AS max_drawdown,
    arg_max(price, trade_timestamp) / arg_min(price, trade_timestamp) - 1 AS day_return
FROM steps GROUP BY code, trade_day
"""

DAILY_TOP_MOVERS = f"""
WITH {PRICED_TICKS_CTE},
closes AS (
    SELECT * FROM priced
    QUALIFY row_number() OVER (PARTITION BY code, trade_day ORDER BY trade_timestamp DESC) = 1
),
moves AS (
    SELECT today.trade_day, today.code, today.trade_price AS close_price,
        today.price / yesterday.price - 1 AS day_return,
        CASE WHEN day_return > 0 THEN 'RISE' ELSE 'FALL' END AS direction
    FROM closes today
    JOIN closes yesterday
        ON today.code = yesterday.code AND today.trade_day = yesterday.trade_day + 1
    WHERE day_return <> 0
)
SELECT trade_day, direction, CAST(row_number() OVER (PARTITION BY trade_day, direction
        ORDER BY round(abs(day_return), 9) DESC, code) AS INTEGER) AS position,
    code, english_name, close_price, day_return
FROM moves LEFT JOIN market_codes ON code = market QUALIFY position <= 10
"""

TICK_GAPS = """
WITH instants AS (
    SELECT code, trade_timestamp FROM tick_store UNION SELECT NULL, trade_timestamp FROM tick_store
)
SELECT code, lag(trade_timestamp) OVER (PARTITION BY code ORDER BY trade_timestamp) AS last_before,
    trade_timestamp AS first_after, first_after - last_before AS gap_ms
FROM instants QUALIFY gap_ms > 1800000
"""

CROSS_QUOTE_PREMIUM = f"""
WITH {PRICED_TICKS_CTE},
quoted AS (
    SELECT *, 'KRW-' || split_part(code, '-', 1) AS rate_code,
        'KRW' || substr(code, strpos(code, '-')) AS direct_code
    FROM priced WHERE contains(code, '-') AND split_part(code, '-', 1) <> 'KRW'
)
SELECT quoted.code, quoted.trade_timestamp,
    CASE WHEN quoted.trade_timestamp - rate.trade_timestamp <= 3600000
        THEN quoted.price * rate.price END AS converted_price,
    CASE WHEN quoted.trade_timestamp - direct.trade_timestamp <= 3600000
        THEN direct.price END AS direct_price,
    direct_price / converted_price AS price_ratio
FROM quoted
ASOF LEFT JOIN priced rate
    ON rate_code = rate.code AND quoted.trade_timestamp >= rate.trade_timestamp
ASOF LEFT JOIN priced direct
    ON direct_code = direct.code AND quoted.trade_timestamp >= direct.trade_timestamp
"""

_CORRELATED_PAIRS_CTES = f"""
{PRICED_TICKS_CTE},
closes AS (
    SELECT code, date_trunc('hour', traded_at) AS hour_start,
        arg_max(price, trade_timestamp) AS price
    FROM priced GROUP BY code, hour_start
),
moves AS (
    SELECT code, hour_start,
        ln(price / lag(price) OVER (PARTITION BY code ORDER BY hour_start)) AS step
    FROM closes QUALIFY step IS NOT NULL
),
pairs AS (
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS hours,
        CASE WHEN min(a.step) < max(a.step) AND min(b.step) < max(b.step)
            THEN corr(a.step, b.step) END AS correlation
    FROM moves a JOIN moves b ON a.hour_start = b.hour_start AND a.code < b.code
    GROUP BY a.code, b.code
)"""

MARKET_CORRELATION = (
    f"WITH {_CORRELATED_PAIRS_CTES} SELECT * FROM pairs WHERE hours >= 5"
)

MARKET_CLUSTERS = f"""
WITH RECURSIVE {_CORRELATED_PAIRS_CTES},
links AS MATERIALIZED (
    SELECT unnest([code_a, code_b]) AS here, unnest([code_b, code_a]) AS there
    FROM pairs WHERE hours >= 48 AND correlation >= 0.5
),
reached AS (
    SELECT DISTINCT code, code AS other FROM priced
    UNION
    SELECT code, there FROM reached JOIN links ON other = here
)
SELECT code, min(other) AS cluster_code, count(*) AS cluster_size FROM reached GROUP BY code
"""

HOURLY_TRADE_FLOW = """
SELECT code, date_trunc('hour', epoch_ms(trade_timestamp)) AS hour_start, count(*) AS trades,
    sum(trade_volume) AS volume,
    coalesce(sum(trade_volume) FILTER (ask_bid = 'BID'), 0) AS bid_volume,
    sum(trade_price * trade_volume) / volume AS vwap
FROM ticker_feed
WHERE stream_type = 'REALTIME' AND code IS NOT NULL AND trade_timestamp IS NOT NULL
    AND isfinite(trade_price) AND trade_price > 0 AND isfinite(trade_volume) AND trade_volume > 0
GROUP BY code, hour_start
"""

TICK_QUALITY_REPORT = """
SELECT CAST(epoch_ms(trade_timestamp) AS DATE) AS trade_day,
    count(*) AS ticks, count(DISTINCT code) AS codes,
    count(*) FILTER (trade_price <= 0) AS no_price,
    count(*) FILTER (trade_price > 0 AND (trade_price < low_price OR trade_price > high_price))
        AS outside_range,
    count(*) FILTER (coalesce(change, '') NOT IN ('RISE', 'EVEN', 'FALL')) AS no_direction,
    count(*) FILTER ("timestamp" < trade_timestamp) AS sent_before_trade,
    count(*) FILTER (code NOT IN (SELECT market FROM market_codes)) AS unlisted
FROM tick_store GROUP BY trade_day
"""

PRICE_SPIKES = f"""
WITH {PRICED_TICKS_CTE},
neighboured AS (
    SELECT code, trade_timestamp, trade_price,
        lag(trade_price) OVER market AS price_before, lead(trade_price) OVER market AS price_after,
        price / greatest(lag(price) OVER market, lead(price) OVER market) AS above,
        price / least(lag(price) OVER market, lead(price) OVER market) AS below
    FROM priced WINDOW market AS (PARTITION BY code ORDER BY trade_timestamp)
)
SELECT * EXCLUDE (above, below), CASE WHEN above > 1.03 THEN above ELSE below END AS price_ratio
FROM neighboured
WHERE price_before IS NOT NULL AND price_after IS NOT NULL AND (above > 1.03 OR below < 1 / 1.03)
"""

LEVERAGE_WIPEOUT_BACKTEST = f"""
WITH {PRICED_TICKS_CTE},
positions AS (SELECT *, unnest(CAST([2, 5, 10, 25, 50, 100] AS BIGINT[])) AS leverage FROM priced),
lives AS (
    SELECT bought.code, leverage, bought.trade_timestamp,
        min(later.trade_timestamp) - bought.trade_timestamp AS lifetime
    FROM positions bought JOIN priced later ON later.code = bought.code
        AND later.trade_timestamp > bought.trade_timestamp
        AND later.trade_price * leverage <= bought.trade_price * (leverage - 1)
    GROUP BY bought.code, leverage, bought.trade_timestamp
)
SELECT code, leverage, count(*) AS positions, count(lifetime) AS wiped_out,
    count(*) FILTER (lifetime <= 60000) AS wiped_in_round,
    list(lifetime ORDER BY lifetime)[(count(lifetime) + 1) // 2] AS median_lifetime_ms
FROM positions LEFT JOIN lives USING (code, leverage, trade_timestamp) GROUP BY code, leverage
"""
