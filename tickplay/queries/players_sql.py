"""DuckDB reference SQL for the player queries."""

from tickplay.queries.shared_sql import DEDUPLICATED_PLAYS_CTES

_NAMED_PLAYS_CTES = f"{DEDUPLICATED_PLAYS_CTES}, named AS (SELECT * FROM parsed WHERE username IS NOT NULL)"


def build_profiles_sql(
    plays_ctes: str, play_order: str = "play_id", extra_aggregates: str = ""
) -> str:
    """Build the player profile query over the `parsed` CTE, which `plays_ctes` must define."""
    return f"""
WITH {plays_ctes}, named AS (SELECT * FROM parsed WHERE username IS NOT NULL),
totals AS (
    SELECT username, count(*) AS plays, {extra_aggregates}
        count(*) FILTER (airecommend_1 OR airecommend_2) AS hint_plays,
        min(received_at) AS first_at, max(received_at) AS last_at,
        avg(finite_balance) AS avg_balance, max(finite_balance) AS best_balance,
        last(balance ORDER BY received_at, {play_order}) FILTER (finite_balance IS NOT NULL)
            AS last_balance
    FROM named GROUP BY username
),
leverages AS (
    SELECT username, leverage AS usual_leverage FROM named WHERE leverage IS NOT NULL
    GROUP BY username, leverage
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, leverage) = 1
),
favourites AS (
    SELECT username, coin AS favourite_coin
    FROM (SELECT username, unnest(coin_set) AS coin FROM named) GROUP BY username, coin
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, coin) = 1
)
SELECT * FROM totals LEFT JOIN leverages USING (username) LEFT JOIN favourites USING (username)
"""


PLAYER_PROFILES = build_profiles_sql(DEDUPLICATED_PLAYS_CTES)

DAILY_LEADERBOARD = f"""
WITH {_NAMED_PLAYS_CTES},
best AS (
    SELECT * FROM named WHERE finite_balance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY play_day, username ORDER BY balance DESC, received_at, play_id) = 1
)
SELECT play_day, CAST(row_number() OVER (
        PARTITION BY play_day ORDER BY balance DESC, received_at, play_id) AS INTEGER) AS position,
    username, play_id, balance
FROM best QUALIFY position <= 100
"""

PLAYER_SESSIONS = f"""
WITH {_NAMED_PLAYS_CTES},
paused AS (
    SELECT *, coalesce(epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
        PARTITION BY username ORDER BY received_at, play_id) > 1800000000, true) AS begins
    FROM named
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (
        PARTITION BY username ORDER BY received_at, play_id) AS session_no
    FROM paused
)
SELECT username, session_no, min(received_at) AS started_at, max(received_at) AS ended_at,
    count(*) AS plays, max(finite_balance) AS best_balance
FROM numbered GROUP BY username, session_no
"""

PLAYER_RETENTION = f"""
WITH {_NAMED_PLAYS_CTES},
cohorts AS (
    SELECT username, min(play_day) AS cohort_day,
        count(*) OVER (PARTITION BY min(play_day)) AS cohort_size
    FROM named GROUP BY username
)
SELECT cohort_day, CAST(play_day - cohort_day AS INTEGER) AS days_later,
    count(DISTINCT username) AS players, cohort_size, players / cohort_size * 100 AS ratio
FROM named JOIN cohorts USING (username) GROUP BY cohort_day, days_later, cohort_size
"""

LEVERAGE_TRANSITIONS = f"""
WITH {_NAMED_PLAYS_CTES},
steps AS (
    SELECT CASE WHEN balance > 1000000 THEN 'gain' WHEN balance = 1000000 THEN 'even'
            ELSE 'loss' END AS outcome,
        leverage AS from_leverage,
        lead(leverage) OVER (PARTITION BY username ORDER BY received_at, play_id) AS to_leverage
    FROM named WHERE leverage IS NOT NULL AND finite_balance IS NOT NULL
)
SELECT outcome, from_leverage, to_leverage, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY outcome, from_leverage) * 100 AS ratio
FROM steps WHERE to_leverage IS NOT NULL GROUP BY outcome, from_leverage, to_leverage
"""

FREQUENT_PLAYERS_APPROX = """
SELECT username, count(*) AS plays, CAST(sum(count(*)) OVER () AS BIGINT) AS total_plays
FROM game_plays WHERE username IS NOT NULL GROUP BY username QUALIFY plays * 200 >= total_plays
"""
