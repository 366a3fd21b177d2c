"""Association rules between the coins that are selected together."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickplay.operators.shaping import with_columns_evaluated_once
from tickplay.plans.plays import coin_set, deduplicate_plays
from tickplay.session import materialize


def mine_association_rules(
    plays: DataFrame, min_baskets: int = 5, support_denominator: int = 500
) -> DataFrame:
    """Return one rule per frequent coin itemset and consequent, with its confidence and lift.

    A basket is a play with at least one coin. An itemset is frequent if it occurs in at least
    `min_baskets` baskets and its support is at least 1 / `support_denominator`. FP-growth merges
    baskets into prefix trees before the shuffle, so popular coins are cheap and the subsets of
    large baskets are never enumerated.
    """
    plays_with_items = with_columns_evaluated_once(
        deduplicate_plays(plays, "coins"), items=coin_set()
    )
    baskets = materialize(
        plays_with_items.select("items").filter(F.array_size("items") > 0), "baskets"
    )
    num_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(num_baskets / support_denominator))
    # Subtract 0.5 so the threshold stays exact when FPGrowth converts the support back to a count.
    min_support = min(1.0, (min_count - 0.5) / max(num_baskets, 1))
    rules = (
        FPGrowth(minSupport=min_support, minConfidence=0.0)
        .fit(baskets)
        .associationRules
    )
    rules_with_counts = rules.select(
        F.sort_array("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * num_baskets).cast("bigint").alias("baskets"),
        "confidence",
        "lift",
    )
    return rules_with_counts.filter(F.col("baskets") >= min_count)
