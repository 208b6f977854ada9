"""Jobs for leakage-free point-in-time snapshots, backtesting and feature drift detection."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from regulars.incremental.accounts import (
    users_to_changes,
    get_latest_changes,
    is_not_deleted,
)
from regulars.models.backtest import BACKTEST_FOREST, backtest
from regulars.models.classifiers import Forest
from regulars.models.training import MAX_TRAINING_ROWS
from regulars.operators import snapshots
from regulars.operators.features import account_features, with_visit_features
from regulars.operators.rule import AdoptionRule
from regulars.operators.sessions import merged_totals, compute_user_totals
from regulars.sources.storage import materialize, resolve_output_folder, publish
from regulars.sources.tables import read_history, read_table

QUARTERS_OF_2024 = tuple(date(2024, month, 1) for month in (1, 4, 7, 10))


def feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    gap_unit: timedelta = snapshots.WEEK,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Write each account's usage features as of the start of every month, labelled with adoption by month end."""
    snapshots_df = snapshots.build_feature_snapshots(
        *read_history(spark, data_dir), gap_unit, rule
    )
    return publish(snapshots_df, f"{resolve_output_folder(spark, output)}/snapshots")


def adoption_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    retrain_on: Sequence[date] = QUARTERS_OF_2024,
    rule: AdoptionRule = AdoptionRule(),
    forest: Forest = BACKTEST_FOREST,
    seed: int = 0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Backtest monthly adoption predictions with periodic retraining, using only data available at the time."""
    snapshots_df = snapshots.build_feature_snapshots(
        *read_history(spark, data_dir), rule=rule
    )
    return backtest(snapshots_df, retrain_on, forest, seed, max_training_rows)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift after applying the account and session feeds, to detect when retraining is needed."""
    users, sessions = read_history(spark, data_dir)
    changes = users_to_changes(users).unionByName(
        read_table(spark, data_dir, "user_updates")
    )
    current_users = (
        get_latest_changes(changes).filter(is_not_deleted()).select(*users.columns)
    )
    baseline_totals = materialize(compute_user_totals(sessions))
    feed_totals = compute_user_totals(
        read_table(spark, data_dir, "engagement_feed").dropDuplicates(["record_id"])
    )
    current_totals = (
        baseline_totals.unionByName(feed_totals)
        .groupBy("user_id")
        .agg(*merged_totals())
    )
    baseline = with_visit_features(account_features(users), baseline_totals)
    return snapshots.compute_feature_drift(
        baseline, with_visit_features(account_features(current_users), current_totals)
    )
