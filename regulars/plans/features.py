"""Jobs for account feature engineering and input data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from regulars.functions.values import email_domain
from regulars.operators import audit, categories, columns, early, features
from regulars.operators.sessions import NO_GAP_HOURS
from regulars.sources.storage import resolve_output_folder, publish
from regulars.sources.tables import read_history, read_table


def user_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    find_sources: bool = False,
    extra_features: Sequence[str] = (),
    no_gap_hours: float = NO_GAP_HOURS,
) -> DataFrame:
    """Write one row of 11 numeric features per account, excluding names and emails.

    `find_sources` one-hot encodes every signup source found in the data instead of the five known ones.
    `extra_features` lists additional numeric account columns to include; their nulls are filled with 0.
    """
    steps = features.account_steps(None if find_sources else features.SIGNUP_SOURCES)
    features_df = features.user_features(
        *read_history(spark, data_dir, extra_features), steps, no_gap_hours
    )
    return publish(features_df, f"{resolve_output_folder(spark, output)}/features")


def early_features(
    spark: SparkSession, data_dir: str, *, feature_days: int = 14, label_days: int = 90
) -> DataFrame:
    """Build features from each account's first `feature_days` days, labelled from later usage to avoid leakage."""
    return early.early_features(
        *read_history(spark, data_dir), feature_days, label_days
    )


def one_hot_sources(
    spark: SparkSession, data_dir: str, *, encode: Sequence[str] = ("creation_source",)
) -> DataFrame:
    """One-hot encode account columns using the observed categories, with one row per account and category."""
    return categories.one_hot_long(
        read_table(spark, data_dir, "users"), "user_id", encode
    )


def custom_feature_steps(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: Sequence[columns.Step] | None = None,
    evaluate: bool = True,
) -> DataFrame:
    """Apply custom feature steps to the accounts; by default, count-encode email domain and organisation.

    With `evaluate`, the result is computed eagerly so that data-dependent errors also identify the failing step.
    """
    users = read_table(spark, data_dir, "users")
    if steps is None:
        steps = [
            columns.derive("email_domain", email_domain("email")),
            columns.group_size("email_domain", "domain_users"),
            columns.group_size("org_id", "org_users"),
            columns.drop(*users.drop("user_id").columns),
        ]
    return columns.apply_steps(users, steps, evaluate)


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in accounts and sessions that would silently affect features or cohorts."""
    return audit.input_audit(*read_history(spark, data_dir))


def last_session_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose recorded last login does not match the session log."""
    return audit.find_last_session_mismatches(*read_history(spark, data_dir))
