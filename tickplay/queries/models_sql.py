"""DuckDB reference SQL for association rules, the only model that can be expressed in SQL."""

from tickplay.queries.shared_sql import DEDUPLICATED_PLAYS_CTES

# Itemsets are extended in lexicographic order and pruned once they fall below minimum support.
COIN_SET_RULES = f"""
WITH RECURSIVE {DEDUPLICATED_PLAYS_CTES},
held AS MATERIALIZED (
    SELECT play_id, unnest(coin_set) AS coin, count(*) OVER () AS total
    FROM parsed WHERE len(coin_set) > 0
),
grown AS (
    SELECT DISTINCT play_id, CAST([] AS VARCHAR[]) AS members, total AS baskets, total FROM held
    UNION ALL
    SELECT * FROM (
        SELECT play_id, list_append(members, coin),
            count(*) OVER (PARTITION BY members, coin) AS holders, held.total
        FROM grown JOIN held USING (play_id) WHERE len(members) = 0 OR coin > members[-1])
    WHERE holders >= 5 AND holders * 500 >= total
),
frequent AS (SELECT DISTINCT members, baskets, total FROM grown),
rules AS (
    SELECT [coin FOR coin IN members IF coin <> consequent] AS antecedent, consequent, baskets
    FROM (SELECT *, unnest(members) AS consequent FROM frequent WHERE len(members) > 1)
)
SELECT rules.*, rules.baskets / given.baskets AS confidence,
    confidence / (alone.baskets / alone.total) AS lift
FROM rules JOIN frequent given ON given.members = antecedent
JOIN frequent alone ON alone.members = [consequent]
"""
