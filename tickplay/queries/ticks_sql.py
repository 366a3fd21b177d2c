"""DuckDB SQL for the batch queries on the message log."""

from tickplay.queries.shared_sql import (
    ALLOWED_CODES,
    DECODED_MESSAGES_CTES,
    LOG_ORDER_DESC,
    LOG_ORDER,
    TICK_COLUMNS,
    TICK_VALUE_COLUMNS,
)

_LATEST_TICKS_CTES = f"""
{DECODED_MESSAGES_CTES},
latest AS (
    SELECT {TICK_COLUMNS} FROM ticks
    QUALIFY row_number() OVER (PARTITION BY code, trade_timestamp ORDER BY {LOG_ORDER_DESC}) = 1
)"""

TICK_PARSE = f"WITH {DECODED_MESSAGES_CTES} SELECT * FROM ticks"

TICK_REJECTS = f"""
WITH {DECODED_MESSAGES_CTES}
SELECT partition_id, msg_offset, logged_at, reason, payload FROM messages WHERE reason IS NOT NULL
"""

TICK_ALLOWLIST = (
    f"WITH {DECODED_MESSAGES_CTES} SELECT * FROM ticks WHERE code IN {ALLOWED_CODES}"
)

TICK_FIRST_WINS = f"""
WITH {DECODED_MESSAGES_CTES}
SELECT {TICK_COLUMNS} FROM ticks
QUALIFY row_number() OVER (PARTITION BY code, trade_timestamp ORDER BY {LOG_ORDER}) = 1
"""

TICK_LAST_WINS = f"WITH {_LATEST_TICKS_CTES} SELECT * FROM latest"

TICK_PARTITION_PROGRESS = f"""
WITH stepped AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (
        PARTITION BY partition_id ORDER BY msg_offset) AS step
    FROM tick_messages
)
SELECT partition_id, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
    next_offset - first_offset - messages AS missing_offsets, count(*) FILTER (step > 1) AS gaps,
    count(DISTINCT msg_offset) FILTER (
        json_extract_string(TRY_CAST(payload AS JSON), '$.code') IN {ALLOWED_CODES}
    ) AS allowed_messages,
    max(logged_at) AS last_logged_at
FROM stepped GROUP BY partition_id
"""

TICK_WRITE_CONFLICTS = f"""
WITH {DECODED_MESSAGES_CTES}
SELECT code, trade_timestamp, count(*) AS messages, count(DISTINCT ({TICK_VALUE_COLUMNS})) AS versions,
    count(DISTINCT partition_id) AS partitions,
    first(trade_price ORDER BY {LOG_ORDER}) AS first_price,
    last(trade_price ORDER BY {LOG_ORDER}) AS last_price
FROM ticks GROUP BY code, trade_timestamp HAVING versions > 1
"""

TICK_STORE_RECONCILE = f"""
WITH {_LATEST_TICKS_CTES},
same_as_last AS (SELECT * FROM latest INTERSECT SELECT {TICK_COLUMNS} FROM tick_store),
same_as_any AS (SELECT {TICK_COLUMNS} FROM ticks INTERSECT SELECT {TICK_COLUMNS} FROM tick_store)
SELECT code, trade_timestamp,
    CASE WHEN same_as_last.code IS NOT NULL THEN 'current'
        WHEN same_as_any.code IS NOT NULL THEN 'stale'
        WHEN tick_store.code IS NOT NULL THEN 'foreign'
        WHEN trade_timestamp <= (SELECT max(trade_timestamp) FROM tick_store) THEN 'lost'
        ELSE 'pending' END AS status,
    latest.trade_price AS log_price, tick_store.trade_price AS store_price
FROM latest
LEFT JOIN tick_store USING (code, trade_timestamp)
LEFT JOIN same_as_last USING (code, trade_timestamp)
LEFT JOIN same_as_any USING (code, trade_timestamp)
"""

TICK_STORE_COMPACTION = f"""
WITH {_LATEST_TICKS_CTES},
different AS (SELECT * FROM latest EXCEPT SELECT {TICK_COLUMNS} FROM tick_store)
SELECT CAST(epoch_ms(trade_timestamp) AS DATE) AS trade_day, count(*) AS ticks,
    count(*) FILTER (tick_store.code IS NULL) AS inserted,
    count(*) FILTER (tick_store.code IS NOT NULL AND different.code IS NOT NULL) AS updated,
    count(*) FILTER (different.code IS NULL) AS unchanged, count(DISTINCT code) AS markets
FROM tick_store FULL JOIN different USING (code, trade_timestamp) GROUP BY trade_day
"""
