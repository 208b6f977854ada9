"""Jobs that analyse adoption by signup month, account age, organisation and invitation chain."""

from pyspark.sql import DataFrame, SparkSession

from regulars.operators import breakdowns, components, invites
from regulars.operators.cohorts import accounts_with_activity
from regulars.operators.rule import AdoptionRule
from regulars.operators.sessions import latest_log_date
from regulars.sources.tables import read_history, read_table


def _load_accounts_with_activity(
    spark: SparkSession, data_dir: str, rule: AdoptionRule
) -> DataFrame:
    return accounts_with_activity(*read_history(spark, data_dir), rule)


def signup_cohort_adoption(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Report cohort sizes and the adoption rate by signup month and source, with subtotals."""
    return breakdowns.signup_cohort_adoption(
        _load_accounts_with_activity(spark, data_dir, rule)
    )


def adoption_curve(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Estimate the cumulative adoption rate by account age for invited and non-invited users."""
    users, sessions = read_history(spark, data_dir)
    return breakdowns.adoption_curve(
        accounts_with_activity(users, sessions, rule), latest_log_date(sessions)
    )


def org_adoption(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Report adoption metrics and the first adopter for each organisation."""
    return breakdowns.org_adoption(_load_accounts_with_activity(spark, data_dir, rule))


def org_peer_features(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Compute the size and adoption rate of each user's organisation as of the day before their signup."""
    return breakdowns.org_peer_features(
        _load_accounts_with_activity(spark, data_dir, rule)
    )


def repeat_inviters(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Count the users in each cohort whose inviter invited more than one member of that cohort."""
    return breakdowns.repeat_inviters(
        _load_accounts_with_activity(spark, data_dir, rule)
    )


def inviter_segment_effect(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Compare adoption rates by the inviter's cohort."""
    return breakdowns.inviter_segment_effect(
        _load_accounts_with_activity(spark, data_dir, rule)
    )


def invite_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root user of each account's invitation chain."""
    return invites.invite_roots(read_table(spark, data_dir, "users"))


def invite_downstream_adoption(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Count each inviter's direct and indirect invitees, and how many of them adopted."""
    return invites.compute_downstream_adoption(
        _load_accounts_with_activity(spark, data_dir, rule)
    )


def org_invite_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of organisations linked by invitations."""
    return components.org_invite_components(read_table(spark, data_dir, "users"))
