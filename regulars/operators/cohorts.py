"""Segmentation of users into the adopted, sporadic and low cohorts, with supporting diagnostics."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.times import day_of
from regulars.functions.values import named
from regulars.operators.columns import Step, validate_names
from regulars.operators.features import account_features, visit_features
from regulars.operators.rule import ADOPTED, LOW, SEGMENTS, AdoptionRule, user_days
from regulars.operators.sessions import (
    merged_totals,
    compute_user_totals,
    drop_null_users,
)
from regulars.operators.skew import lookup_join, repeat_rows
from regulars.sources.schemas import ENGAGEMENT_SCHEMA, require_columns


def score_user_days(
    daily_activity: DataFrame, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Aggregate `user_days` output to one row per user, with session totals and the segment assigned by `rule`.

    `adopted_on` is the date that completes an adopted user's first burst, and `sessions_needed` is the sequence
    number of the session that does so. Callers select what they need; Spark prunes unused columns down to the scan.
    """
    is_burst = F.col("burst_size") >= rule.min_visits
    excess_visits = F.col("burst_size") - rule.min_visits
    is_adopted = F.col("segment") == ADOPTED
    return (
        daily_activity.withColumns(
            {"burst_size": rule.burst_size(), "places_so_far": rule.places_so_far()}
        )
        .groupBy("user_id")
        .agg(
            *merged_totals(),
            F.count_if("has_visit").cast("int").alias("visit_days"),
            F.min(F.when(rule.places() > 0, F.col("day"))).alias("first_counted_day"),
            F.min(F.when(is_burst, F.col("day"))).alias("adopted_on"),
            F.min(F.when(is_burst, F.col("places_so_far") - excess_visits)).alias(
                "sessions_needed"
            ),
            rule.segment(F.sum(rule.visits()), F.max("burst_size")).alias("segment"),
        )
        .withColumns(
            {
                "adopted": is_adopted,
                "adopted_on": F.when(is_adopted, F.col("adopted_on")),
                "sessions_needed": F.when(is_adopted, F.col("sessions_needed")),
            }
        )
    )


def user_activity(
    sessions: DataFrame, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Score every user in a session log with `score_user_days`, in a single pass."""
    return score_user_days(
        user_days(require_columns(sessions, ENGAGEMENT_SCHEMA, "engagement")), rule
    )


def accounts_with_activity(
    users: DataFrame, sessions: DataFrame, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Left join accounts to `user_activity`. Without sessions, `adopted` is false and other activity is null."""
    return users.join(user_activity(sessions, rule), "user_id", "left").fillna(
        False, ["adopted"]
    )


def _fill_inactive_defaults(scored: DataFrame) -> DataFrame:
    return scored.fillna({"segment": LOW, "adopted": False, "visit_days": 0})


def adoption_scores(
    sessions: DataFrame,
    rule: AdoptionRule = AdoptionRule(),
    users: DataFrame | None = None,
) -> DataFrame:
    """Return `(user_id, visit_days, adopted, segment)` for every user in the log, with or without an account."""
    scored = user_activity(sessions, rule)
    if rule.include_inactive:
        if users is None:
            raise ValueError(
                "a rule that includes inactive accounts needs the users table"
            )
        scored = _fill_inactive_defaults(
            scored.join(users.select("user_id"), "user_id", "full")
        )
    return scored.select("user_id", "visit_days", "adopted", "segment")


def select_cohorts(segmented: DataFrame, cohorts: Sequence[str]) -> DataFrame:
    validate_names(cohorts, SEGMENTS, "cohort")
    return segmented.filter(F.col("segment").isin(list(cohorts)))


def segmented_users(
    users: DataFrame,
    sessions: DataFrame,
    rule: AdoptionRule = AdoptionRule(),
    cohorts: Sequence[str] = SEGMENTS,
    steps: Iterable[Step] | None = None,
) -> DataFrame:
    """Return the features, `adopted` and `segment` for accounts in the given cohorts."""
    segmented = segment_accounts(
        account_features(users, steps), user_activity(sessions, rule), rule
    )
    return select_cohorts(segmented, cohorts)


def segment_accounts(
    accounts: DataFrame, activity: DataFrame, rule: AdoptionRule
) -> DataFrame:
    """Join precomputed `account_features` and `user_activity` into the `segmented_users` schema."""
    if rule.include_inactive:
        joined = _fill_inactive_defaults(accounts.join(activity, "user_id", "left"))
    else:
        joined = accounts.join(activity, "user_id")
    return joined.select(
        *map(named, accounts.columns), *visit_features(), "adopted", "segment"
    )


def adoption_dates(
    users: DataFrame, sessions: DataFrame, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Return each adopted user's adoption date and the days to adoption from first session and from signup."""
    return (
        user_activity(sessions, rule)
        .filter("adopted")
        .join(users, "user_id", "left")
        .select(
            "user_id",
            "adopted_on",
            "sessions_needed",
            F.datediff("adopted_on", "first_counted_day").alias(
                "days_from_first_session"
            ),
            F.datediff("adopted_on", day_of("creation_time")).alias("days_from_signup"),
        )
    )


def low_activity_users(
    users: DataFrame, sessions: DataFrame, min_visits: int = 3
) -> DataFrame:
    """Return the users from either input that have too few visits to be tested for a burst."""
    accounts = users.select("user_id", F.lit(True).alias("has_account"))
    return (
        compute_user_totals(sessions)
        .join(accounts, "user_id", "full")
        .select(
            "user_id",
            F.coalesce("n_visits", F.lit(0)).alias("n_visits"),
            F.when(F.col("n_visits").isNull(), "never_visited")
            .otherwise("few_visits")
            .alias("reason"),
            F.col("has_account").isNotNull().alias("has_account"),
        )
        .filter(F.col("n_visits") < min_visits)
    )


def qualifying_visits(sessions: DataFrame, min_visits: int = 3) -> DataFrame:
    """Return the burst test's input: sessions with non-null `visited`, for users with at least `min_visits` visits."""
    eligible_users = (
        compute_user_totals(sessions)
        .filter(F.col("n_visits") >= min_visits)
        .select("user_id")
    )
    valid_sessions = drop_null_users(sessions).filter(F.col("visited").isNotNull())
    return lookup_join(valid_sessions, eligible_users, ["user_id"], "left_semi").select(
        *sessions.columns
    )


def label_visits(sessions: DataFrame, rule: AdoptionRule = AdoptionRule()) -> DataFrame:
    """Add the user's `adopted` flag to every session, using false where `user_id` is null."""
    adopters = (
        user_activity(sessions, rule).filter("adopted").select("user_id", "adopted")
    )
    return lookup_join(sessions, adopters, ["user_id"], "left").select(
        *sessions.columns, F.col("adopted").isNotNull().alias("adopted")
    )


def rolling_gap_sums(
    sessions: DataFrame, min_visits: int = 3, max_days: int = 7
) -> DataFrame:
    """Evaluate the coded rule per session, returning each gap in days and the sum of the last `min_visits` gaps.

    Same-day sessions differ only in sequence number, so the window runs over daily rows, which are then exploded
    into sessions. A sum of gaps equals the date difference to the session preceding the first gap.
    """
    rule = AdoptionRule(min_visits, max_days)
    user_window = Window.partitionBy("user_id").orderBy("day")
    lag_offsets = range(1, rule.min_visits + 1)
    daily_activity = (
        user_days(sessions.filter(F.col("visited").isNotNull()))
        .select("user_id", "day", "n_recorded")
        .withColumns(
            {"n_before": rule.places_so_far() - F.col("n_recorded")}
            | {
                f"day_{offset}": F.lag("day", offset).over(user_window)
                for offset in lag_offsets
            }
            | {
                f"n_{offset}": F.lag("n_recorded", offset).over(user_window)
                for offset in lag_offsets
            }
        )
    )
    seq = F.col("n_before") + F.col("place")
    lookback = F.least(F.lit(rule.min_visits), seq - 1)
    sessions_covered = F.col("place")
    window_start = F.when(lookback < sessions_covered, F.col("day"))
    for offset in lag_offsets:
        sessions_covered = sessions_covered + F.col(f"n_{offset}")
        window_start = window_start.when(
            lookback < sessions_covered, F.col(f"day_{offset}")
        )
    window_days = F.when(seq >= rule.min_visits, F.datediff("day", window_start))
    return repeat_rows(daily_activity, "n_recorded", "place").select(
        "user_id",
        seq.alias("seq"),
        F.col("day").alias("session_date"),
        F.coalesce(
            F.when(F.col("place") == 1, F.datediff("day", "day_1")), F.lit(0)
        ).alias("gap_days"),
        window_days.alias("window_days"),
        F.coalesce(window_days <= rule.max_days, F.lit(False)).alias("hit"),
    )
