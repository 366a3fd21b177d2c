"""DuckDB SQL equivalents of the report snapshots."""

from tickplay.queries.shared_sql import ALL_DELIVERIES_CTES, TOP_BALANCE_FLAG_CTES

_ALL = "flagged"
_TOP = "(SELECT * FROM flagged WHERE is_top)"
_RATIO_EXPR = "count(*) / sum(count(*)) OVER () * 100"


def _coin_ratio_sql(rows: str, ratio_expr: str = _RATIO_EXPR) -> str:
    return f"""SELECT coin, count(*) AS count, {ratio_expr} AS ratio
        FROM (SELECT unnest(coin_list) AS coin FROM {rows}) GROUP BY coin"""


def _avg_sell_time_by_slot_sql(rows: str) -> str:
    avg_exprs = (
        f"avg(sells[{slot}].sell_time) AS avg_sell_time_{slot}" for slot in (1, 2, 3)
    )
    return f"SELECT {', '.join(avg_exprs)} FROM {rows}"


def _avg_sell_time_by_coin_sql(rows: str) -> str:
    return f"""SELECT coin, avg(sell_time) AS avg_sell_time
        FROM (SELECT unnest(sells, recursive := true) FROM {rows})
        WHERE coin IS NOT NULL GROUP BY coin"""


def _ratio_by_key_sql(rows: str, key: str) -> str:
    return f"SELECT {key} AS {key}, count(*) AS count, {_RATIO_EXPR} AS ratio FROM {rows} GROUP BY 1"


def _avg_balance_by_key_sql(rows: str, key: str) -> str:
    return f"SELECT {key} AS {key}, avg(balance) AS avg_balance FROM {rows} GROUP BY 1"


_AVG_PAGE_TIME_SQL = """SELECT avg(TRY_CAST(remainingtime_1 AS INTEGER)) AS avg_time_1,
    avg(TRY_CAST(remainingtime_2 AS INTEGER)) AS avg_time_2, avg(remainingtime_3) AS avg_time_3
    FROM flagged"""
_ROUNDED_RATIO_EXPR = (
    f"CAST(round(CAST(CAST({_RATIO_EXPR} AS VARCHAR) AS DECIMAL(38, 30)), 2) AS DOUBLE)"
)

# Maps each snapshot name to its grouping column and its query over the `flagged` CTE.
_SNAPSHOTS = {
    "coin_ratio": ("coin", _coin_ratio_sql(_ALL)),
    "page_time_avg": (None, _AVG_PAGE_TIME_SQL),
    "sell_time_avg": (None, _avg_sell_time_by_slot_sql(_ALL)),
    "coin_avg_sell_time": ("coin", _avg_sell_time_by_coin_sql(_ALL)),
    "avg_balance": (None, "SELECT avg(balance) AS avg_balance FROM flagged"),
    "top_10_percent_coin_ratio": ("coin", _coin_ratio_sql(_TOP, _ROUNDED_RATIO_EXPR)),
    "top_10_percent_avg_sell_time_by_category": (
        None,
        _avg_sell_time_by_slot_sql(_TOP),
    ),
    "top_10_percent_coin_avg_sell_time": ("coin", _avg_sell_time_by_coin_sql(_TOP)),
} | {
    f"{prefix}{dimension}_{metric}": (key, build_query(rows, key))
    for prefix, rows in (("", _ALL), ("top_10_percent_", _TOP))
    for dimension, key in (
        ("leverage", "leverage"),
        ("ai_recommend_1", "aiRecommend_1"),
        ("ai_recommend_2", "aiRecommend_2"),
    )
    for metric, build_query in (
        ("ratio", _ratio_by_key_sql),
        ("avg_balance", _avg_balance_by_key_sql),
    )
}


def build_report_sql(parsed_ctes: str, with_top: bool = True) -> str:
    """Build a query with one row per snapshot, group and measure from CTEs defining `parsed`."""
    subqueries = []
    for name, (key, query) in _SNAPSHOTS.items():
        if with_top or not name.startswith("top_"):
            measures = f"COLUMNS(* EXCLUDE ({key}))" if key else "COLUMNS(*)"
            subqueries.append(
                f"""
                SELECT '{name}' AS snapshot, group_key, measure, value
                FROM (SELECT CAST({key or "NULL"} AS VARCHAR) AS group_key,
                    CAST({measures} AS DOUBLE) FROM ({query}))
                UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (group_key))))"""
            )
    return (
        f"WITH {parsed_ctes}, {TOP_BALANCE_FLAG_CTES} {' UNION ALL '.join(subqueries)}"
    )


def _snapshot_sql(name: str) -> str:
    return f"WITH {ALL_DELIVERIES_CTES}, {TOP_BALANCE_FLAG_CTES} {_SNAPSHOTS[name][1]}"


def _union_hint_snapshots_sql(name_template: str) -> str:
    subqueries = [f"""SELECT {hint} AS hint, * RENAME (airecommend_{hint} AS used)
            FROM ({_SNAPSHOTS[name_template.format(hint)][1]})""" for hint in (1, 2)]
    return f"WITH {ALL_DELIVERIES_CTES}, {TOP_BALANCE_FLAG_CTES} {' UNION ALL '.join(subqueries)}"


PLAY_REPORT = build_report_sql(ALL_DELIVERIES_CTES)
COIN_RATIO = _snapshot_sql("coin_ratio")
PAGE_TIME_AVG = _snapshot_sql("page_time_avg")
SELL_TIME_AVG = _snapshot_sql("sell_time_avg")
COIN_AVG_SELL_TIME = _snapshot_sql("coin_avg_sell_time")
LEVERAGE_RATIO = _snapshot_sql("leverage_ratio")
AI_RECOMMEND_RATIO = _union_hint_snapshots_sql("ai_recommend_{}_ratio")
AVG_BALANCE = _snapshot_sql("avg_balance")
LEVERAGE_AVG_BALANCE = _snapshot_sql("leverage_avg_balance")
AI_RECOMMEND_AVG_BALANCE = _union_hint_snapshots_sql("ai_recommend_{}_avg_balance")
TOP_10_PERCENT_COIN_RATIO = _snapshot_sql("top_10_percent_coin_ratio")
TOP_10_PERCENT_AVG_SELL_TIME_BY_CATEGORY = _snapshot_sql(
    "top_10_percent_avg_sell_time_by_category"
)
TOP_10_PERCENT_COIN_AVG_SELL_TIME = _snapshot_sql("top_10_percent_coin_avg_sell_time")
TOP_10_PERCENT_LEVERAGE_RATIO = _snapshot_sql("top_10_percent_leverage_ratio")
TOP_10_PERCENT_AI_RECOMMEND_RATIO = _union_hint_snapshots_sql(
    "top_10_percent_ai_recommend_{}_ratio"
)
TOP_10_PERCENT_LEVERAGE_AVG_BALANCE = _snapshot_sql(
    "top_10_percent_leverage_avg_balance"
)
TOP_10_PERCENT_AI_RECOMMEND_AVG_BALANCE = _union_hint_snapshots_sql(
    "top_10_percent_ai_recommend_{}_avg_balance"
)
AI_RECOMMEND_1_RATIO = _snapshot_sql("ai_recommend_1_ratio")
AI_RECOMMEND_2_RATIO = _snapshot_sql("ai_recommend_2_ratio")
AI_RECOMMEND_1_AVG_BALANCE = _snapshot_sql("ai_recommend_1_avg_balance")
AI_RECOMMEND_2_AVG_BALANCE = _snapshot_sql("ai_recommend_2_avg_balance")
TOP_10_PERCENT_AI_RECOMMEND_1_RATIO = _snapshot_sql(
    "top_10_percent_ai_recommend_1_ratio"
)
TOP_10_PERCENT_AI_RECOMMEND_2_RATIO = _snapshot_sql(
    "top_10_percent_ai_recommend_2_ratio"
)
TOP_10_PERCENT_AI_RECOMMEND_1_AVG_BALANCE = _snapshot_sql(
    "top_10_percent_ai_recommend_1_avg_balance"
)
TOP_10_PERCENT_AI_RECOMMEND_2_AVG_BALANCE = _snapshot_sql(
    "top_10_percent_ai_recommend_2_avg_balance"
)
TOP_10_PERCENT_PLAYS = f"""
WITH {ALL_DELIVERIES_CTES}, {TOP_BALANCE_FLAG_CTES}
SELECT play_id, username, balance, threshold FROM flagged WHERE is_top
"""
