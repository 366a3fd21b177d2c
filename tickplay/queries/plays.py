"""Play-level and aggregate queries on game plays."""

from pyspark.sql import DataFrame, SparkSession

from tickplay.jobs.plays import write_daily_report, write_typed_plays
from tickplay.operators.shaping import ensure_parallelism
from tickplay.plans import play_pricing, play_stats
from tickplay.plans.drift import build_drift_report
from tickplay.plans.plays import downcast_page_times, build_sell_events
from tickplay.plans.posts import get_accepted_plays, decode_posts
from tickplay.session import scratch_folder
from tickplay.sources.landing import find_duplicate_files
from tickplay.sources.play_files import validate_file_contents
from tickplay.sources.schemas import PLAY_SCHEMA
from tickplay.sources.tables import read_parquet, read_table, read_tables, table_path


def clickstream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed rows with the report's 12-column schema, downcasting the page times."""
    return downcast_page_times(
        read_parquet(spark, table_path(data_dir, "game_plays"), PLAY_SCHEMA)
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file and report how its columns differ from the declared schema."""
    files = ensure_parallelism(read_table(spark, data_dir, "landing_files"))
    return validate_file_contents(files).drop("reason", "modified_at")


def landing_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier landing files, which would double-count plays."""
    return find_duplicate_files(read_table(spark, data_dir, "landing_files"))


def play_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plays, parse their JSON columns and write them partitioned by day."""
    plays = read_table(spark, data_dir, "game_plays")
    return write_typed_plays(plays, scratch_folder(spark, "typed-plays"))


def play_sell_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sell event, flagging whether the coin was selected in that play."""
    return build_sell_events(read_table(spark, data_dir, "game_plays"))


def play_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of redeliveries and of values the report would drop or misinterpret."""
    plays, markets = read_tables(spark, data_dir, "game_plays", "market_codes")
    return play_stats.quality_report(ensure_parallelism(plays), markets)


def play_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of play counts and mean balances by leverage and hint usage."""
    return play_stats.build_segment_cube(read_table(spark, data_dir, "game_plays"))


def daily_play_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily summary metrics, computing the top-decile threshold separately for each day."""
    plays = read_table(spark, data_dir, "game_plays")
    return write_daily_report(plays, scratch_folder(spark, "daily-report"))


def coin_top_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's lift: its selection rate in top-decile plays relative to all plays."""
    return play_stats.compute_coin_top_lift(
        *read_tables(spark, data_dir, "game_plays", "market_codes")
    )


def ai_hint_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final balances of plays with and without each hint, per leverage."""
    return play_stats.compute_hint_effect(read_table(spark, data_dir, "game_plays"))


def page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversion funnel from the setup pages to the final balance."""
    return play_stats.build_page_funnel(read_table(spark, data_dir, "game_plays"))


def sell_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 90th percentile of sell time per coin."""
    return play_stats.sell_time_quantiles(read_table(spark, data_dir, "game_plays"))


def balance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate balance quantiles, overall and per leverage."""
    return play_stats.compute_balance_quantiles(
        read_table(spark, data_dir, "game_plays")
    )


def play_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rank and percentile of each finished play."""
    return play_stats.rank_plays(read_table(spark, data_dir, "game_plays"))


def play_sell_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sell event with its entry price, exit price and leveraged return."""
    return play_pricing.sell_prices(
        *read_tables(spark, data_dir, "game_plays", "tick_store")
    )


def play_round_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest and highest price of each selected coin during the round."""
    return play_pricing.round_price_range(
        *read_tables(spark, data_dir, "game_plays", "tick_store")
    )


def play_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported balance against stored prices and assign a verdict."""
    return play_pricing.balance_audit(
        *read_tables(spark, data_dir, "game_plays", "tick_store")
    )


def play_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-field distribution drift between each day's posts and the historical plays."""
    plays, posts = read_tables(spark, data_dir, "game_plays", "play_posts")
    posted_plays = get_accepted_plays(
        decode_posts(ensure_parallelism(posts))
    ).withColumnRenamed("post_id", "play_id")
    return build_drift_report(ensure_parallelism(plays), posted_plays)
