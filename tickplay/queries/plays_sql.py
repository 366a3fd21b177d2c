"""DuckDB reference SQL for the play queries."""

from tickplay.queries.shared_sql import (
    ALL_DELIVERIES_CTES,
    DEDUPLICATED_PLAYS_CTES,
    TOP_BALANCE_FLAG_CTES,
    LANDED_AND_POSTED_PLAYS_CTES,
    PRICED_TICKS_CTE,
)

CLICKSTREAM_SCAN = """
SELECT * EXCLUDE (play_id, received_at) REPLACE (
    TRY_CAST(remainingtime_1 AS INTEGER) AS remainingtime_1,
    TRY_CAST(remainingtime_2 AS INTEGER) AS remainingtime_2)
FROM game_plays
"""

LANDING_REPEATED_FILES = """
SELECT file_path, modified_at, octet_length(file_bytes) AS size_bytes,
    first_value(file_path) OVER (PARTITION BY file_bytes ORDER BY modified_at, file_path)
        AS first_path
FROM landing_files WHERE size_bytes > 0 QUALIFY file_path <> first_path
"""

PLAY_NORMALIZE = f"""
WITH {DEDUPLICATED_PLAYS_CTES}
SELECT play_id, play_day, username, coin_list AS coins,
    [TRY_CAST(remainingtime_1 AS INTEGER), TRY_CAST(remainingtime_2 AS INTEGER), remainingtime_3]
        AS remaining_times,
    [sell.coin FOR sell IN sells] AS sell_coins, [sell.sell_time FOR sell IN sells] AS sell_times,
    leverage, airecommend_1, airecommend_2, balance
FROM parsed
"""

PLAY_SELL_EVENTS = f"""
WITH {DEDUPLICATED_PLAYS_CTES}
SELECT play_id, slot, coin, sell_time, list_contains(coin_set, coin) AS selected
FROM (SELECT play_id, coin_set, unnest(sells, recursive := true) FROM parsed)
WHERE coin IS NOT NULL
"""

PLAY_QUALITY_REPORT = f"""
WITH {ALL_DELIVERIES_CTES},
elements AS (
    SELECT play_id, unnest(coin_list) AS coin,
        unnest(json_type(TRY_CAST(coins AS JSON), '$[*]')) AS kind
    FROM parsed
),
strangers AS (
    SELECT play_id FROM elements
    WHERE coin IS NOT NULL AND (kind <> 'VARCHAR' OR coin NOT IN (SELECT market FROM market_codes))
)
SELECT play_day, count(*) AS deliveries, count(DISTINCT play_id) AS plays,
    count(DISTINCT play_id) FILTER (username IS NULL OR username = '') AS no_name,
    count(DISTINCT play_id) FILTER (
        coins IS NOT NULL AND json_type(TRY_CAST(coins AS JSON)) IS DISTINCT FROM 'ARRAY'
    ) AS bad_coins,
    count(DISTINCT play_id) FILTER (play_id IN (SELECT play_id FROM strangers)) AS unknown_coin,
    count(DISTINCT play_id) FILTER (list_bool_or(list_transform(
        [userselltime_1, userselltime_2, userselltime_3],
        lambda sell, slot: sell IS NOT NULL AND (sells[slot].sell_time IS NULL
            OR json_type(TRY_CAST(sell AS JSON), '$.coin') IS DISTINCT FROM 'VARCHAR')
    ))) AS bad_sell,
    count(DISTINCT play_id) FILTER (
        least(remainingtime_1, remainingtime_2, remainingtime_3) < 0
        OR greatest(remainingtime_1, remainingtime_2, remainingtime_3) > 2147483647
    ) AS bad_page_time,
    count(DISTINCT play_id) FILTER (finite_balance IS NULL) AS no_balance
FROM parsed GROUP BY play_day
"""

PLAY_SEGMENT_CUBE = f"""
WITH {ALL_DELIVERIES_CTES}, {TOP_BALANCE_FLAG_CTES}
SELECT CAST(grouping(leverage, airecommend_1, airecommend_2) AS INTEGER) AS level,
    leverage, airecommend_1, airecommend_2, count(*) AS plays,
    count(*) FILTER (is_top) AS top_plays, avg(balance) AS avg_balance,
    avg(balance) FILTER (is_top) AS top_avg_balance
FROM flagged GROUP BY CUBE (leverage, airecommend_1, airecommend_2) HAVING count(*) > 0
"""

DAILY_PLAY_REPORT = f"""
WITH {DEDUPLICATED_PLAYS_CTES},
cuts AS (
    SELECT play_day, balance AS threshold FROM parsed WHERE finite_balance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY play_day ORDER BY balance)
        = (9 * count(*) OVER (PARTITION BY play_day) + 9) // 10
)
SELECT play_day, count(*) AS plays, count(DISTINCT username) AS players,
    count(*) FILTER (airecommend_1) AS hint_1_plays,
    count(*) FILTER (airecommend_2) AS hint_2_plays,
    avg(finite_balance) AS avg_balance, threshold,
    count(*) FILTER (finite_balance >= threshold) AS top_plays,
    avg(finite_balance) FILTER (finite_balance >= threshold) AS top_avg_balance
FROM parsed LEFT JOIN cuts USING (play_day) GROUP BY play_day, threshold
"""

COIN_TOP_LIFT = f"""
WITH {ALL_DELIVERIES_CTES}, {TOP_BALANCE_FLAG_CTES}
SELECT coin, english_name, count(*) AS plays, count(*) FILTER (is_top) AS top_plays,
    (top_plays / (SELECT nullif(count(*) FILTER (is_top), 0) FROM flagged))
        / (plays / (SELECT count(*) FROM flagged)) AS lift
FROM (SELECT unnest(coin_set) AS coin, is_top FROM flagged) LEFT JOIN market_codes ON coin = market
GROUP BY coin, english_name
"""

AI_HINT_EFFECT = f"""
WITH {DEDUPLICATED_PLAYS_CTES},
stacked AS (
    SELECT unnest([1, 2]) AS hint, unnest([airecommend_1, airecommend_2]) AS used, leverage, balance
    FROM parsed WHERE finite_balance IS NOT NULL
)
SELECT hint, leverage,
    count(*) FILTER (used) AS plays_with, count(*) FILTER (NOT used) AS plays_without,
    avg(balance) FILTER (used) AS avg_with, avg(balance) FILTER (NOT used) AS avg_without,
    sqrt(var_samp(balance) FILTER (used) / plays_with
        + var_samp(balance) FILTER (NOT used) / plays_without) AS std_error,
    (avg_with - avg_without) / nullif(std_error, 0) AS t_value
FROM stacked WHERE used IS NOT NULL GROUP BY hint, leverage
"""

PAGE_FUNNEL = f"""
WITH {DEDUPLICATED_PLAYS_CTES},
steps AS (
    SELECT *, remainingtime_1 IS NOT NULL AS one, one AND remainingtime_2 IS NOT NULL AS two,
        two AND remainingtime_3 IS NOT NULL AS three
    FROM parsed
)
SELECT play_day, airecommend_1, count(*) AS plays, count(*) FILTER (one) AS page_1,
    count(*) FILTER (two) AS page_2, count(*) FILTER (three) AS page_3,
    count(finite_balance) FILTER (three) AS finished, finished / plays * 100 AS finish_ratio
FROM steps GROUP BY play_day, airecommend_1
"""

SELL_TIME_QUANTILES = f"""
WITH {ALL_DELIVERIES_CTES},
sorted AS (
    SELECT coin, count(*) AS n, list(sell_time ORDER BY sell_time) AS times
    FROM (SELECT unnest(sells, recursive := true) FROM parsed)
    WHERE coin IS NOT NULL AND sell_time IS NOT NULL GROUP BY coin
)
SELECT coin, n AS sells, times[(n + 3) // 4] AS p25, times[(n + 1) // 2] AS p50,
    times[(3 * n + 3) // 4] AS p75, times[(9 * n + 9) // 10] AS p90
FROM sorted
"""

PLAY_STANDING = f"""
WITH {DEDUPLICATED_PLAYS_CTES}
SELECT play_id, balance, rank() OVER (ORDER BY balance DESC) AS overall_rank,
    rank() OVER (PARTITION BY leverage ORDER BY balance DESC) AS leverage_rank,
    (rank() OVER (ORDER BY balance) - 1) / count(*) OVER () * 100 AS beaten_ratio
FROM parsed WHERE finite_balance IS NOT NULL
"""

PLAY_SELL_PRICES = f"""
WITH {DEDUPLICATED_PLAYS_CTES}, {PRICED_TICKS_CTE},
sold AS (
    SELECT *, epoch_us(received_at) - 60000000 AS start_us
    FROM (SELECT play_id, received_at, leverage, unnest(sells, recursive := true) FROM parsed)
    WHERE coin IS NOT NULL AND sell_time BETWEEN 0 AND 60
)
SELECT play_id, slot, coin, bought.trade_price AS entry_price, given.trade_price AS exit_price,
    leverage * (given.price / bought.price - 1) AS leveraged_return
FROM sold
ASOF LEFT JOIN priced bought ON coin = bought.code AND start_us >= bought.trade_timestamp * 1000
ASOF LEFT JOIN priced given
    ON coin = given.code AND start_us + sell_time * 1000000 >= given.trade_timestamp * 1000
"""

PLAY_ROUND_PRICE_RANGE = f"""
WITH {DEDUPLICATED_PLAYS_CTES}, {PRICED_TICKS_CTE},
held AS (SELECT play_id, epoch_us(received_at) AS end_us, unnest(coin_set) AS coin FROM parsed)
SELECT play_id, coin, count(trade_price) AS ticks,
    min(trade_price) AS lowest_price, max(trade_price) AS highest_price
FROM held LEFT JOIN priced
    ON coin = code AND trade_timestamp * 1000 >= end_us - 60000000
    AND trade_timestamp * 1000 < end_us
GROUP BY play_id, coin
"""

PLAY_BALANCE_AUDIT = f"""
WITH {DEDUPLICATED_PLAYS_CTES}, {PRICED_TICKS_CTE},
held AS (
    SELECT play_id, leverage, coin, epoch_us(received_at) // 1000 - 60000 AS bought_at,
        bought_at + 1000 * least(60, list_min(
            [sell.sell_time FOR sell IN sells IF sell.coin = coin AND sell.sell_time >= 0]
        )) AS sold_at
    FROM (SELECT *, unnest(coin_set) AS coin FROM parsed)
),
recomputed AS (
    SELECT play_id, count(*) AS coins,
        bool_and(coalesce(leverage > 0 AND bought.price > 0, false)) AS is_complete,
        CASE WHEN is_complete
            THEN 1000000 * avg(greatest(0, 1 + leverage * (given.price / bought.price - 1)))
        END AS expected_balance,
        CASE WHEN is_complete THEN
            max(greatest(bought_at - bought.trade_timestamp, sold_at - given.trade_timestamp))
        END AS price_age_ms
    FROM held
    ASOF LEFT JOIN priced bought ON coin = bought.code AND bought_at >= bought.trade_timestamp
    ASOF LEFT JOIN priced given ON coin = given.code AND sold_at >= given.trade_timestamp
    GROUP BY play_id
)
SELECT play_id, leverage, balance AS reported_balance, coalesce(recomputed.coins, 0) AS coins,
    expected_balance, price_age_ms, balance - expected_balance AS difference,
    CASE WHEN is_complete THEN 1e4 * leverage * sqrt(greatest(1, price_age_ms / 900000)) END
        AS tolerance,
    CASE WHEN balance < 0 THEN 'impossible' WHEN difference IS NULL THEN 'unverifiable'
        WHEN difference > tolerance THEN 'overstated'
        WHEN difference < -tolerance THEN 'understated'
        WHEN tolerance > least(abs(expected_balance - 1e6), 5e5) THEN 'inconclusive'
        ELSE 'confirmed' END AS verdict
FROM parsed LEFT JOIN recomputed USING (play_id) WHERE finite_balance IS NOT NULL
"""

PLAY_DRIFT_REPORT = f"""
WITH {LANDED_AND_POSTED_PLAYS_CTES},
stacked AS (
    SELECT CASE WHEN is_posted THEN play_day END AS play_day,
        unnest(['remainingtime_1', 'remainingtime_2', 'remainingtime_3', 'userselltime_1',
            'userselltime_2', 'userselltime_3', 'leverage', 'airecommend_1', 'airecommend_2',
            'balance']) AS field,
        unnest([remainingtime_1, remainingtime_2, remainingtime_3, sells[1].sell_time,
            sells[2].sell_time, sells[3].sell_time, leverage, CAST(airecommend_1 AS INTEGER),
            CAST(airecommend_2 AS INTEGER), finite_balance]) AS value
    FROM parsed
),
sides AS (
    SELECT play_day, field, value, true AS is_new FROM stacked WHERE play_day IS NOT NULL
    UNION ALL
    SELECT days.play_day, field, value, false
    FROM stacked, (SELECT DISTINCT play_day FROM parsed WHERE is_posted) days
    WHERE stacked.play_day IS NULL
),
gaps AS (
    SELECT *, abs(
        count(value) FILTER (is_new) OVER so_far
            / nullif(count(value) FILTER (is_new) OVER whole, 0)
        - count(value) FILTER (NOT is_new) OVER so_far
            / nullif(count(value) FILTER (NOT is_new) OVER whole, 0)) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY play_day, field),
        so_far AS (PARTITION BY play_day, field ORDER BY value)
)
SELECT play_day, field,
    100 * avg(CAST(value IS NULL AS INTEGER)) FILTER (NOT is_new) AS old_missing_ratio,
    100 * avg(CAST(value IS NULL AS INTEGER)) FILTER (is_new) AS new_missing_ratio,
    max(gap) AS distance
FROM gaps GROUP BY play_day, field
"""
