"""Queries on players."""

from pyspark.sql import DataFrame, SparkSession

from tickplay.jobs.plays import write_player_profiles, write_player_sketches
from tickplay.plans import players
from tickplay.session import scratch_folder
from tickplay.sources.tables import read_table


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one profile per player as JSON Lines for the personal analysis page."""
    plays = read_table(spark, data_dir, "game_plays")
    return write_player_profiles(plays, scratch_folder(spark, "profiles"))


def daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 players for each day."""
    return players.daily_leaderboard(read_table(spark, data_dir, "game_plays"))


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's plays, starting a new session after a gap of over 30 minutes."""
    return players.sessions(read_table(spark, data_dir, "game_plays"))


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new players."""
    return players.compute_retention(read_table(spark, data_dir, "game_plays"))


def leverage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leverage transitions between a player's consecutive plays, by previous outcome."""
    return players.leverage_transitions(read_table(spark, data_dir, "game_plays"))


def active_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate daily, weekly and all-time active players."""
    plays = read_table(spark, data_dir, "game_plays")
    return players.estimate_active_players(
        write_player_sketches(plays, scratch_folder(spark, "sketches"))
    )


def frequent_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: shared or automated usernames with enough plays to bias the report."""
    return players.find_frequent_players(read_table(spark, data_dir, "game_plays"))
