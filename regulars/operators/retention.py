"""Retention, inactivity and re-engagement analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.times import day_of, week_start
from regulars.functions.values import percent, total
from regulars.operators.cohorts import user_activity
from regulars.operators.rule import AdoptionRule
from regulars.operators.sessions import (
    intersession_mu,
    latest_log_date,
    filter_visits,
    visit_days,
)
from regulars.sources.storage import Scratch


def compute_weekly_retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by the week of their first visit."""
    first_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every user in a cohort is active in its first week, so the maximum active count equals the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_week"))
    return (
        filter_visits(sessions)
        .select("user_id", week_start(day_of("ts")).alias("week"))
        .distinct()
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("n_active"))
        .select(
            "cohort_week", "weeks_since", cohort_size.alias("cohort_size"), "n_active"
        )
        .withColumn("retention_percent", percent("n_active", "cohort_size"))
    )


def rolling_active_users(
    sessions: DataFrame,
    window_sizes: Sequence[int] = (1, 7, 28),
    min_visits: int = 3,
    max_days: int = 7,
) -> DataFrame:
    """Compute exact active user counts per date over trailing windows of `window_sizes` days.

    `at_pace` counts users with at least `min_visits` visit days across that date and the preceding `max_days` days.

    Each visit day covers the dates up to the user's next one, so a user is counted once per date. This turns
    distinct counts into sums, and lets users be aggregated before the intervals are exploded into dates.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    max_lookback = max(*window_sizes, max_days + 1)
    days_covered = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_lookback)
    )
    days_at_pace = (
        max_days + 1 - F.datediff("day", F.lag("day", min_visits - 1).over(user_window))
    )
    intervals, log_stats = Scratch(sessions.sparkSession).store_measured(
        visit_days(sessions)
        .select(
            "day",
            days_covered.alias("n_dates"),
            F.greatest(days_at_pace, F.lit(0)).alias("n_pace_dates"),
        )
        .groupBy("day", "n_dates", "n_pace_dates")
        .agg(F.count("*").alias("n_users")),
        last_day=F.max("day"),
    )
    # Add an interval with no users that spans the whole log, so that dates without visits also appear.
    date_spine = intervals.agg(
        F.min("day").alias("day"),
        (F.datediff(F.max("day"), F.min("day")) + 1).alias("n_dates"),
    )

    def count_users_within(n_days: Column | int) -> Column:
        return total(F.when(F.col("days_on") < n_days, F.col("n_users")))

    return (
        intervals.unionByName(date_spine, allowMissingColumns=True)
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), F.col("n_dates") - 1)))
        .groupBy(F.date_add("day", "days_on").alias("day"))
        .agg(
            *(
                count_users_within(days).alias(f"active_{days}d")
                for days in window_sizes
            ),
            count_users_within(F.col("n_pace_dates")).alias("at_pace"),
        )
        .filter(F.col("day") <= log_stats["last_day"])
    )


def silence_return_rates(
    sessions: DataFrame, min_days: Sequence[int] = (7, 14, 30, 60, 90)
) -> DataFrame:
    """Count the inactivity gaps that reach each `min_days` threshold, and how many ended with a return visit.

    A gap runs from each visit day to the user's next one, or to the end of the log if there is none.
    """
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        visit_days(sessions)
        .withColumn("next_day", next_day)
        .withColumn(
            "length",
            F.datediff(F.coalesce("next_day", latest_log_date(sessions)), "day"),
        )
        .withColumn(
            "longest_before",
            F.coalesce(F.max("length").over(preceding_window), F.lit(-1)),
        )
    )

    def count_gaps(days: int) -> Column:
        meets_threshold = F.col("length") >= days
        return F.struct(
            F.lit(days).alias("min_days"),
            F.count_if(meets_threshold).alias("n_silences"),
            F.count_if(meets_threshold & (F.col("longest_before") < days)).alias(
                "n_users"
            ),
            F.count_if(meets_threshold & F.col("next_day").isNotNull()).alias(
                "n_returned"
            ),
        )

    return (
        gaps.agg(F.array(*map(count_gaps, min_days)).alias("counts"))
        .select(F.inline("counts"))
        .withColumn("return_percent", percent("n_returned", "n_silences"))
    )


def compute_weekday_usage(
    sessions: DataFrame, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Count each cohort's visits and users by weekday (1 is Monday) and hour."""
    user_counts = (
        filter_visits(sessions)
        .groupBy(
            "user_id",
            (F.weekday(day_of("ts")) + 1).alias("weekday"),
            F.hour("ts").alias("hour"),
        )
        .count()
    )
    return (
        user_counts.join(
            user_activity(sessions, rule).select("user_id", "segment"), "user_id"
        )
        .groupBy("segment", "weekday", "hour")
        .agg(F.sum("count").alias("n_sessions"), F.count("*").alias("n_users"))
        .withColumn(
            "percent",
            percent(
                "n_sessions", F.sum("n_sessions").over(Window.partitionBy("segment"))
            ),
        )
    )


def find_reengagement_candidates(
    users: DataFrame,
    sessions: DataFrame,
    rule: AdoptionRule = AdoptionRule(),
    min_account_days: int = 30,
    long_gap_hours: float = 168.0,
) -> DataFrame:
    """Return non-adopted users with at most one visit or long gaps between sessions, excluding new accounts."""
    reason = F.when(F.col("n_visits") <= 1, "single_visit").when(
        intersession_mu() > long_gap_hours, "long_gaps"
    )
    account_age_days = F.datediff("today", day_of("creation_time"))
    return (
        user_activity(sessions, rule)
        .withColumns({"reason": reason, "today": latest_log_date(sessions)})
        .filter(~F.col("adopted") & F.col("reason").isNotNull())
        .join(users, "user_id")
        .filter(account_age_days.isNull() | (account_age_days >= min_account_days))
        .select(
            "user_id",
            "email",
            F.col("opted_in_to_mailing_list").eqNullSafe(1).alias("may_email"),
            "segment",
            "reason",
            "n_visits",
            intersession_mu().alias("intersession_mu"),
            F.datediff("today", day_of("last_ts")).alias("days_silent"),
        )
    )
