"""Jobs that incrementally refresh stored tables from the account and session feeds.

With a new `output` folder, each job first runs an initial load from historical data. With a previously used
folder, it resumes from the stored state and skips records it has already processed.
"""

from pyspark.sql import DataFrame, SparkSession

from regulars.incremental.accounts import AccountTable
from regulars.incremental.daily_totals import DailyTotals, backfill
from regulars.incremental.features import FeatureTable
from regulars.incremental.segments import SegmentTable
from regulars.operators.rule import AdoptionRule
from regulars.sources.storage import resolve_output_folder
from regulars.sources.tables import read_history, read_table
from regulars.streaming.replay import split_into_batches


def upsert_users(
    spark: SparkSession, data_dir: str, output: str | None = None, *, n_batches: int = 2
) -> DataFrame:
    """Merge inserts, updates and deletes into the account table and return the updated table."""
    account_table = AccountTable(spark, resolve_output_folder(spark, output))
    account_table.load(read_table(spark, data_dir, "users"))
    for changes in split_into_batches(
        read_table(spark, data_dir, "user_updates"), n_batches
    ):
        account_table.merge(changes)
    return account_table.read()


def refresh_user_features(
    spark: SparkSession, data_dir: str, output: str | None = None, *, n_batches: int = 2
) -> DataFrame:
    """Apply new sessions and account changes to the feature table and return the updated table."""
    feature_table = FeatureTable(spark, resolve_output_folder(spark, output))
    feature_table.load(*read_history(spark, data_dir))
    feed = read_table(spark, data_dir, "engagement_feed")
    changes = read_table(spark, data_dir, "user_updates")
    for batch in zip(
        split_into_batches(feed, n_batches), split_into_batches(changes, n_batches)
    ):
        feature_table.apply(*batch)
    return feature_table.read()


def refresh_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Rescore the users in the session feed, store their scores and return those whose segment changed."""
    segment_table = SegmentTable(spark, resolve_output_folder(spark, output), rule)
    segment_table.load(read_table(spark, data_dir, "engagement"))
    return segment_table.apply(read_table(spark, data_dir, "engagement_feed"))


def backfill_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill daily totals with late-arriving sessions and return the old and new totals for affected days."""
    daily_totals = DailyTotals(spark, resolve_output_folder(spark, output))
    daily_totals.load(read_table(spark, data_dir, "engagement"))
    return backfill(daily_totals, read_table(spark, data_dir, "engagement_feed"))
