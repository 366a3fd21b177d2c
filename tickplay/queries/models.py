"""Queries that fit a model and return its scores."""

from pyspark.sql import DataFrame, SparkSession

from tickplay.models import (
    balance_effects,
    coin_rules,
    price_direction,
    recommendations,
    segments,
    skill,
    suspicion,
    top_finish,
)
from tickplay.operators.shaping import ensure_parallelism
from tickplay.sources.tables import read_table, read_tables


def coin_set_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from all frequent itemsets of selected coins."""
    return coin_rules.mine_association_rules(read_table(spark, data_dir, "game_plays"))


def player_skill_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each player's skill, adjusted for the difficulty of the hours they played in."""
    return skill.compute_skill_ratings(read_table(spark, data_dir, "game_plays"))


def top_finish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier plays and predict each later play's probability of a top-decile finish."""
    return top_finish.predict_top_finish(read_table(spark, data_dir, "game_plays"))


def balance_effects_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of the final balance on leverage and the two hints."""
    return balance_effects.fit_balance_regression(
        read_table(spark, data_dir, "game_plays")
    )


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into four segments by their use of hints and high leverage."""
    return segments.segment_players(read_table(spark, data_dir, "game_plays"))


def coin_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three coins per player that they have not selected before."""
    plays, markets = read_tables(spark, data_dir, "game_plays", "market_codes")
    return recommendations.recommend_coins(plays, markets)


def price_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a market closes higher in the next hour."""
    return price_direction.predict_price_direction(
        read_table(spark, data_dir, "tick_store")
    )


def suspicious_player_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's indicators of bot activity or forged posts, with a suspicion score."""
    return suspicion.compute_suspicion_scores(
        ensure_parallelism(read_table(spark, data_dir, "game_plays"))
    )
