"""Jobs that segment users into adopted, sporadic and low cohorts, and analyse the adoption rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from regulars.operators import cohorts as operators
from regulars.operators import rule_studies
from regulars.operators.rule import SEGMENTS, AdoptionRule
from regulars.sources.storage import resolve_output_folder, publish
from regulars.sources.tables import read_history, read_table


def adoption_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Write the segment and `adopted` flag for each user in the session log."""
    users = read_table(spark, data_dir, "users") if rule.include_inactive else None
    scores = operators.adoption_scores(
        read_table(spark, data_dir, "engagement"), rule, users
    )
    return publish(
        scores.drop("visit_days"), f"{resolve_output_folder(spark, output)}/scores"
    )


def adoption_scores_documented(
    spark: SparkSession, data_dir: str, *, min_visits: int = 3, max_days: int = 7
) -> DataFrame:
    """Score every account and every user in the log by the documented rule: any three active days within a week."""
    users, sessions = read_history(spark, data_dir)
    return operators.adoption_scores(
        sessions, AdoptionRule.documented(min_visits, max_days), users
    )


def segmented_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rule: AdoptionRule = AdoptionRule(),
    cohorts: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Write each user's features, label and segment, partitioned by `segment` and sorted by `user_id`."""
    segmented = operators.segmented_users(*read_history(spark, data_dir), rule, cohorts)
    return publish(
        segmented,
        f"{resolve_output_folder(spark, output)}/cohorts",
        partition_by=["segment"],
        order_by=["user_id"],
    )


def adoption_dates(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Return each adopted user's adoption date, with the number of sessions and days to adoption."""
    return operators.adoption_dates(*read_history(spark, data_dir), rule)


def low_activity_users(
    spark: SparkSession, data_dir: str, *, min_visits: int = 3
) -> DataFrame:
    """List users who were not evaluated for adoption because they have too few visits or none."""
    return operators.low_activity_users(*read_history(spark, data_dir), min_visits)


def qualifying_visits(
    spark: SparkSession, data_dir: str, *, min_visits: int = 3
) -> DataFrame:
    """Return the sessions of users with enough visits to be evaluated for adoption."""
    return operators.qualifying_visits(
        read_table(spark, data_dir, "engagement"), min_visits
    )


def label_visits(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Label every session with its user's `adopted` flag."""
    return operators.label_visits(read_table(spark, data_dir, "engagement"), rule)


def rolling_gap_sums(
    spark: SparkSession, data_dir: str, *, min_visits: int = 3, max_days: int = 7
) -> DataFrame:
    """Return the coded rule's rolling gap sum for every session, to explain each user's cohort assignment."""
    return operators.rolling_gap_sums(
        read_table(spark, data_dir, "engagement"), min_visits, max_days
    )


def adoption_business_days(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Score each user by calendar days and by business days, since usage follows the working week."""
    return rule_studies.compare_business_day_segments(
        read_table(spark, data_dir, "engagement"), rule
    )


def rule_disagreement(
    spark: SparkSession, data_dir: str, *, min_visits: int = 3, max_days: int = 7
) -> DataFrame:
    """Cross-tabulate users by their cohort under the coded rule and under the documented rule."""
    return rule_studies.compute_rule_disagreement(
        *read_history(spark, data_dir), min_visits, max_days
    )


def adoption_rule_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    min_visits: Sequence[int] = (2, 3, 4, 5),
    max_days: Sequence[int] = (3, 7, 14, 30),
) -> DataFrame:
    """Compute cohort sizes for every combination of `min_visits` and `max_days`."""
    return rule_studies.sweep_rule_parameters(
        read_table(spark, data_dir, "engagement"), min_visits, max_days
    )


def segment_transitions(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Count cohort transitions between the start and end of each month."""
    return rule_studies.segment_transitions(
        read_table(spark, data_dir, "engagement"), rule
    )
