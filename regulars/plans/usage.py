"""Retention, product usage and re-engagement jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from regulars.operators import actions, retention
from regulars.operators.rule import AdoptionRule
from regulars.sources.storage import resolve_output_folder, publish, releases_scratch
from regulars.sources.tables import read_history, read_table


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first visit."""
    return retention.compute_weekly_retention(read_table(spark, data_dir, "engagement"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users per date, and users who meet the visit frequency for adoption."""
    return retention.rolling_active_users(read_table(spark, data_dir, "engagement"))


def silence_return_rates(
    spark: SparkSession, data_dir: str, *, min_days: Sequence[int] = (7, 14, 30, 60, 90)
) -> DataFrame:
    """Compute the return rate for each inactivity threshold, to help decide when to send reminders."""
    return retention.silence_return_rates(
        read_table(spark, data_dir, "engagement"), min_days
    )


def weekday_usage(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Aggregate each cohort's usage by weekday and hour."""
    return retention.compute_weekday_usage(
        read_table(spark, data_dir, "engagement"), rule
    )


@releases_scratch
def reengagement_list(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rule: AdoptionRule = AdoptionRule(),
    min_account_days: int = 30,
    long_gap_hours: float = 168.0,
) -> DataFrame:
    """Write a campaign list of established users who visited only once or at long intervals."""
    campaign_df = retention.find_reengagement_candidates(
        *read_history(spark, data_dir), rule, min_account_days, long_gap_hours
    )
    return publish(campaign_df, f"{resolve_output_folder(spark, output)}/campaign")


def usage_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: Sequence[str] = actions.FUNNEL_STEPS,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Compute the onboarding funnel for each cohort to show where non-adopters drop off."""
    actions_df = read_table(spark, data_dir, "product_actions")
    sessions_df = read_table(spark, data_dir, "engagement")
    return actions.usage_funnel(actions_df, sessions_df, steps, rule)


def action_adoption_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    early_hours: int = 168,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Compute the adoption lift associated with each action in a user's first week."""
    actions_df = read_table(spark, data_dir, "product_actions")
    return actions.action_adoption_lift(
        actions_df, *read_history(spark, data_dir), early_hours, rule
    )


def frequent_action_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    min_steps: int = 2,
    max_steps: int = 5,
    support: float = 0.01,
    early_hours: int = 168,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Mine frequent action sequences among new users and compute the adoption rate for each."""
    actions_df = read_table(spark, data_dir, "product_actions")
    history = read_history(spark, data_dir)
    return actions.frequent_action_paths(
        actions_df, *history, min_steps, max_steps, support, early_hours, rule
    )


def session_actions(
    spark: SparkSession, data_dir: str, *, max_hours: int = 12
) -> DataFrame:
    """Match each action to the user's most recent login within the preceding `max_hours`."""
    actions_df = read_table(spark, data_dir, "product_actions")
    sessions_df = read_table(spark, data_dir, "engagement")
    return actions.session_actions(actions_df, sessions_df, max_hours)
