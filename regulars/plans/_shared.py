"""Pipeline stages shared by multiple jobs."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from regulars.models.classifiers import AdoptionModel, Forest
from regulars.models.training import training_data
from regulars.operators.cohorts import segment_accounts, user_activity
from regulars.operators.features import account_features, with_visit_features
from regulars.operators.profiles import segment_profile
from regulars.operators.rule import AdoptionRule
from regulars.sources.storage import (
    Scratch,
    register_run_settings,
    compute_file_fingerprint,
    resolve_output_folder,
    publish_if_absent,
)


def resolve_run_folder(
    spark: SparkSession, output: str | None, run_id: str | None
) -> str:
    """Return a run's output folder. Generated run ids have a timestamp prefix, so that runs sort chronologically."""
    run_id = run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    return f"{resolve_output_folder(spark, output)}/run_id={run_id}"


def register_history_inputs(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    rule: AdoptionRule,
    extra_features: Sequence[str],
) -> None:
    """Record the account and session file fingerprint and run settings; fail if `folder` was built with others."""
    fingerprint = compute_file_fingerprint(
        spark, f"{data_dir}/users.parquet", f"{data_dir}/engagement.parquet"
    )
    register_run_settings(
        spark,
        folder,
        {"input": fingerprint, "extra_features": extra_features, **asdict(rule)},
    )


def publish_cohort_tables(
    users: DataFrame, sessions: DataFrame, rule: AdoptionRule, folder: str
) -> DataFrame:
    """Write any missing `features`, `cohorts` and `profile` tables to `folder`, and return the cohorts.

    The session log is scanned once, or not at all if only the profile is missing.
    """
    spark = users.sparkSession
    accounts = account_features(users)
    activity = user_activity(sessions, rule)
    with Scratch(spark) as scratch:
        materialize_activity = cache(lambda: scratch.store(activity))
        publish_if_absent(
            spark,
            f"{folder}/features",
            lambda: with_visit_features(accounts, materialize_activity()),
        )
        cohorts = publish_if_absent(
            spark,
            f"{folder}/cohorts",
            lambda: segment_accounts(accounts, materialize_activity(), rule),
            segment_accounts(accounts, activity, rule).schema,
            partition_by=["segment"],
            order_by=["user_id"],
        )
    publish_if_absent(spark, f"{folder}/profile", lambda: segment_profile(cohorts))
    return cohorts


def train_and_save(
    training_table: DataFrame,
    path: str,
    forest: Forest,
    seed: int,
    max_training_rows: int,
) -> AdoptionModel:
    """Fit a random forest on the labelled rows of `training_table` and save the model to `path`."""
    with training_data(
        training_table.dropna(subset="label"),
        seed=seed,
        max_training_rows=max_training_rows,
    ) as data:
        model = AdoptionModel.fit(data, forest)
    model.save(training_table.sparkSession, path)
    return model
