"""DuckDB reference SQL for the market list queries."""

# Maps each flag column to its JSON path within market_event.
_FLAG_PATHS = {
    "market_warning": "warning",
    "price_fluctuations": "caution.PRICE_FLUCTUATIONS",
    "trading_volume_soaring": "caution.TRADING_VOLUME_SOARING",
    "deposit_amount_soaring": "caution.DEPOSIT_AMOUNT_SOARING",
    "global_price_differences": "caution.GLOBAL_PRICE_DIFFERENCES",
    "concentration_of_small_accounts": "caution.CONCENTRATION_OF_SMALL_ACCOUNTS",
}
_VALUE_NAMES = ("korean_name", "english_name", *_FLAG_PATHS)
_VALUE_COLUMNS_SQL = ", ".join(_VALUE_NAMES)
_LATEST_FIRST_ORDER = "fetched_at DESC, fetch_id DESC, position DESC"
_FLAG_COLUMNS = ", ".join(
    f"""CASE coalesce(json_type(element, '$.market_event.{path}'), 'missing')
        WHEN 'missing' THEN false
        WHEN 'BOOLEAN' THEN json_extract_string(element, '$.market_event.{path}') = 'true'
        END AS {name}""" for name, path in _FLAG_PATHS.items()
)
_CHANGED_NAMES = ", ".join(
    f"CASE WHEN fetched.{name} IS DISTINCT FROM market_codes.{name} THEN '{name}' END"
    for name in _VALUE_NAMES
)

_FLATTEN_CTES = f"""
arrays AS (
    SELECT fetch_id, fetched_at, json_extract(TRY_CAST(body AS JSON), '$[*]') AS elements
    FROM market_feed WHERE json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
),
usable AS (
    SELECT * FROM arrays
    WHERE len(elements) = len(list_filter(elements, lambda element:
        json_type(element, '$.market') = 'VARCHAR'
        AND json_type(element, '$.korean_name') IN ('VARCHAR', 'NULL')
        AND json_type(element, '$.english_name') IN ('VARCHAR', 'NULL')))
),
flat AS (
    SELECT fetch_id, CAST(position AS INTEGER) AS position, fetched_at,
        json_extract_string(element, '$.market') AS market,
        json_extract_string(element, '$.korean_name') AS korean_name,
        json_extract_string(element, '$.english_name') AS english_name, {_FLAG_COLUMNS}
    FROM (SELECT fetch_id, fetched_at, unnest(elements) AS element,
        generate_subscripts(elements, 1) AS position FROM usable)
)"""

MARKET_FLATTEN = f"WITH {_FLATTEN_CTES} SELECT * FROM flat"

MARKET_UPSERT = f"""
WITH {_FLATTEN_CTES}
SELECT market, {_VALUE_COLUMNS_SQL} FROM flat
QUALIFY row_number() OVER (PARTITION BY market ORDER BY {_LATEST_FIRST_ORDER}) = 1
UNION ALL
SELECT market, {_VALUE_COLUMNS_SQL} FROM market_codes ANTI JOIN flat USING (market)
"""

MARKET_HISTORY = f"""
WITH {_FLATTEN_CTES},
per_fetch AS (
    SELECT *, struct_pack({_VALUE_COLUMNS_SQL}) AS content FROM flat
    QUALIFY row_number() OVER (PARTITION BY market, fetch_id ORDER BY position DESC) = 1
),
starts AS (
    SELECT * FROM per_fetch
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY market ORDER BY fetched_at, fetch_id)
)
SELECT market, CAST(row_number() OVER in_order AS INTEGER) AS version, fetched_at AS valid_from,
    lead(fetched_at) OVER in_order AS valid_to, {_VALUE_COLUMNS_SQL}
FROM starts WINDOW in_order AS (PARTITION BY market ORDER BY fetched_at, fetch_id)
"""

MARKET_TABLE_DRIFT = f"""
WITH {_FLATTEN_CTES},
newest AS (SELECT fetch_id FROM usable ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1),
fetched AS (
    SELECT * FROM flat SEMI JOIN newest USING (fetch_id)
    QUALIFY row_number() OVER (PARTITION BY market ORDER BY position DESC) = 1
),
compared AS (
    SELECT market,
        CASE WHEN market_codes.market IS NULL THEN 'new' WHEN fetched.market IS NULL THEN 'delisted'
            ELSE 'changed' END AS status,
        [name FOR name IN [{_CHANGED_NAMES}] IF name IS NOT NULL] AS differing
    FROM fetched FULL JOIN market_codes USING (market)
)
SELECT market, status, CASE WHEN status = 'changed' THEN differing ELSE [] END AS changed_columns,
    (SELECT fetch_id FROM newest) AS fetch_id
FROM compared WHERE (status <> 'changed' OR len(differing) > 0) AND EXISTS (SELECT * FROM newest)
"""

TICKS_BY_WARNING_STATE = f"""
WITH {_FLATTEN_CTES},
known AS (
    SELECT market, epoch_us(fetched_at) AS since_us, market_warning FROM flat
    QUALIFY row_number() OVER (PARTITION BY market, fetched_at ORDER BY {_LATEST_FIRST_ORDER}) = 1
)
SELECT code,
    CASE market_warning WHEN true THEN 'warned' WHEN false THEN 'clear' ELSE 'unknown' END AS state,
    count(*) AS ticks, avg(CAST(change_rate AS DOUBLE)) AS avg_change_rate,
    max(change_rate) AS max_change_rate
FROM tick_store ASOF LEFT JOIN known ON code = market AND trade_timestamp * 1000 >= since_us
GROUP BY code, state
"""
