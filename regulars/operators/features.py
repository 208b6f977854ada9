"""Numeric feature tables with one row per account."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.times import tenure_days
from regulars.functions.values import named
from regulars.operators.categories import flag_names, one_hot_encode
from regulars.operators.columns import (
    Step,
    apply_steps,
    derive,
    drop,
    fill_nulls,
    presence_flag,
)
from regulars.operators.sessions import (
    NO_GAP_HOURS,
    intersession_mu,
    compute_user_totals,
)
from regulars.sources.schemas import ENGAGEMENT_SCHEMA, USERS_SCHEMA, require_columns

# Known values of `creation_source`.
SIGNUP_SOURCES = (
    "GUEST_INVITE",
    "ORG_INVITE",
    "PERSONAL_PROJECTS",
    "SIGNUP",
    "SIGNUP_GOOGLE_AUTH",
)

MARKETING_FLAGS = ("opted_in_to_mailing_list", "enabled_for_marketing_drip")
BINARY_FEATURES = (
    *MARKETING_FLAGS,
    "invited_by_user_id",
    *flag_names("creation_source", SIGNUP_SOURCES),
)
# These describe the same sessions that define adoption, so they leak the label.
USAGE_FEATURES = ("n_visits", "intersession_mu", "usage_tenure")


def account_steps(sources: Sequence[str] | None = SIGNUP_SOURCES) -> list[Step]:
    """Return the default account feature pipeline. `sources=None` encodes every source in the data."""
    return [
        derive(
            "usage_tenure", tenure_days("creation_time", "last_session_creation_time")
        ),
        presence_flag("invited_by_user_id"),
        drop("name", "email", "org_id", "creation_time", "last_session_creation_time"),
        fill_nulls(0),
        Step(
            "encode creation_source",
            lambda df: one_hot_encode(
                df, ["creation_source"], {"creation_source": sources}
            ),
        ),
    ]


def account_features(
    users: DataFrame, steps: Iterable[Step] | None = None
) -> DataFrame:
    """Build features from account attributes only. Extra columns in `users` are passed through as features."""
    require_columns(users, USERS_SCHEMA, "users")
    return apply_steps(users, account_steps() if steps is None else steps)


def visit_features(no_gap_hours: float = NO_GAP_HOURS) -> list[Column]:
    """Return feature expressions over per-user session totals. The totals are null for users without sessions."""
    return [
        intersession_mu(no_gap_hours).alias("intersession_mu"),
        F.coalesce("n_visits", F.lit(0)).alias("n_visits"),
    ]


def with_visit_features(
    accounts: DataFrame, totals: DataFrame, no_gap_hours: float = NO_GAP_HOURS
) -> DataFrame:
    """Left join `account_features` output to per-user session totals and add the visit features."""
    return accounts.join(totals, "user_id", "left").select(
        *map(named, accounts.columns), *visit_features(no_gap_hours)
    )


def user_features(
    users: DataFrame,
    sessions: DataFrame,
    steps: Iterable[Step] | None = None,
    no_gap_hours: float = NO_GAP_HOURS,
) -> DataFrame:
    """Build the features for every account, with nulls filled and names and emails dropped."""
    accounts = account_features(users, steps)
    return with_visit_features(
        accounts,
        compute_user_totals(require_columns(sessions, ENGAGEMENT_SCHEMA, "engagement")),
        no_gap_hours,
    )


def feature_columns(df: DataFrame) -> list[str]:
    """Return a feature table's column names, excluding the user id, label and cohort columns."""
    return [
        name
        for name in df.columns
        if name not in ("user_id", "label", "adopted", "segment")
    ]


def feature_values(
    df: DataFrame, id_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot a feature table to long format: `id_columns`, `feature` and its `value` as a double."""
    values = [named(feature).cast("double").alias(feature) for feature in features]
    return df.unpivot(list(id_columns), values, "feature", "value")
