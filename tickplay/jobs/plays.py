"""Jobs that write tables derived from landed plays. Each returns the full table after the write."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickplay.functions.times import is_on_days
from tickplay.plans.play_stats import daily_report
from tickplay.plans.players import build_daily_sketches, profiles
from tickplay.plans.plays import assign_play_identity, normalize_plays
from tickplay.sinks.versioned import VersionedTable
from tickplay.sources.schemas import LANDED_OR_POSTED_PLAY_SCHEMA
from tickplay.sources.tables import read_parquet


def read_landed_plays(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Read a folder's plays, whether landed directly or from posts, and assign their identities."""
    return assign_play_identity(
        read_parquet(spark, landing_folder, LANDED_OR_POSTED_PLAY_SCHEMA)
    )


def write_typed_plays(
    plays: DataFrame, path: str, days: Collection[date] = ()
) -> DataFrame:
    """Write typed, deduplicated plays, overwriting `days` (default: the days in the input)."""
    return _overwrite_day_partitions(
        normalize_plays(_filter_by_received_date(plays, days)), path, days
    )


def write_daily_report(
    plays: DataFrame, path: str, days: Collection[date] = ()
) -> DataFrame:
    """Write daily summary metrics, overwriting `days` (default: the days in the input)."""
    return _overwrite_day_partitions(
        daily_report(_filter_by_received_date(plays, days)), path, days
    )


def write_player_sketches(
    plays: DataFrame, path: str, days: Collection[date] = ()
) -> DataFrame:
    """Write daily distinct-player sketches, overwriting `days` (default: the days in the input).

    Weekly and all-time counts use only the sketches, so adding a day does not reread earlier plays.
    """
    return _overwrite_day_partitions(
        build_daily_sketches(_filter_by_received_date(plays, days)), path, days
    )


def write_player_profiles(plays: DataFrame, path: str) -> DataFrame:
    """Overwrite all player profiles as JSON Lines. The file count scales with the data volume."""
    profiles_df = profiles(plays)
    table = VersionedTable(
        plays.sparkSession, path, profiles_df.schema, file_format="json"
    )
    table.replace(profiles_df)
    return table.read()


def _filter_by_received_date(plays: DataFrame, days: Collection[date]) -> DataFrame:
    return plays.filter(is_on_days("received_at", days)) if days else plays


def _overwrite_day_partitions(
    df: DataFrame, path: str, days: Collection[date]
) -> DataFrame:
    table = VersionedTable(df.sparkSession, path, df.schema, "play_day")
    table.replace_parts(df, {day.isoformat() for day in days})
    return table.read()
