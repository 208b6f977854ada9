"""Views and summaries of the session log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from regulars.operators import habits, sessions, sketches
from regulars.sources.storage import resolve_output_folder, publish
from regulars.sources.tables import read_table


def visit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log per user: session and visit counts, first and last timestamps, and mean gap in hours."""
    return sessions.visit_stats(read_table(spark, data_dir, "engagement"))


def daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the session log to one row per user and active day."""
    return sessions.aggregate_daily_visits(read_table(spark, data_dir, "engagement"))


def session_gaps(
    spark: SparkSession, data_dir: str, *, gap_unit: timedelta | None = None
) -> DataFrame:
    """Add the time since the user's previous session to each session, in hours, days and optionally `gap_unit`."""
    return sessions.session_gaps(read_table(spark, data_dir, "engagement"), gap_unit)


def per_user_map(spark: SparkSession, data_dir: str, *, hours: int = 24) -> DataFrame:
    """Group each user's visits into periods of `hours` hours, using the per-user map (table-to-table) hook."""
    return habits.build_visit_periods(read_table(spark, data_dir, "engagement"), hours)


def per_user_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's longest daily streak, using the per-user reduce (table-to-value) hook."""
    return habits.compute_longest_streaks(read_table(spark, data_dir, "engagement"))


def approx_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily user sketches and merge them to estimate weekly, monthly and all-time active users."""
    daily_sketches_df = sketches.build_daily_user_sketches(
        read_table(spark, data_dir, "engagement")
    )
    return sketches.estimate_active_users(
        publish(
            daily_sketches_df, f"{resolve_output_folder(spark, output)}/daily_sketches"
        )
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time between visits per cohort, since the mean hides the distribution."""
    return sketches.estimate_gap_quantiles(read_table(spark, data_dir, "engagement"))


def approx_heavy_users(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters, such as bots and service accounts, that make up a large share of the log."""
    return sketches.find_heavy_users(read_table(spark, data_dir, "engagement"), one_in)
