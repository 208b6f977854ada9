"""The session log `(ts, user_id, visited)`: totals, days of use and gaps.

A *session* is any row with a user; a *visit* is a session whose `visited` is above 0. Repeated rows count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    epoch_hours,
    seconds_to_units,
    seconds_between,
)
from regulars.functions.values import total
from regulars.operators.running import (
    add_row_numbers,
    add_running_aggregates,
    running_max,
)
from regulars.operators.skew import HotKeys
from regulars.sources.storage import materialize

# Sentinel mean gap, in hours, imputed for users with at most one visit.
NO_GAP_HOURS = 999.0


def drop_null_users(sessions: DataFrame) -> DataFrame:
    return sessions.filter(F.col("user_id").isNotNull())


def filter_visits(sessions: DataFrame) -> DataFrame:
    return sessions.filter(F.col("user_id").isNotNull() & (F.col("visited") > 0))


def latest_log_date(sessions: DataFrame) -> Column:
    """Return the latest date in the log as a scalar subquery, used as the current date since the log may be stale."""
    return sessions.agg(day_of(F.max("ts"))).scalar()


def session_totals() -> list[Column]:
    """Return the base aggregates for all visit features. They can be re-aggregated with `merged_totals`."""
    return [
        F.count("*").alias("n_sessions"),
        total("visited").alias("n_visits"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]


def merged_totals() -> list[Column]:
    """Return aggregates that merge partial `session_totals` results."""
    return [
        total("n_sessions").alias("n_sessions"),
        total("n_visits").alias("n_visits"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]


def compute_user_totals(sessions: DataFrame) -> DataFrame:
    """Compute `session_totals` for each user in the log."""
    return drop_null_users(sessions).groupBy("user_id").agg(*session_totals())


def mean_gap_hours() -> Column:
    """Return the mean gap between a user's sessions, using timestamps truncated to the hour.

    The first session has a gap of 0. The gaps sum to the time from the first session to the last, so no sort is needed.
    """
    return F.try_divide(epoch_hours("last_ts") - epoch_hours("first_ts"), "n_sessions")


def intersession_mu(no_gap_hours: float = NO_GAP_HOURS) -> Column:
    """Return the mean gap feature, imputing `no_gap_hours` for users with at most one visit to avoid nulls."""
    return F.when(F.col("n_visits") > 1, mean_gap_hours()).otherwise(
        float(no_gap_hours)
    )


def visit_stats(sessions: DataFrame) -> DataFrame:
    """Compute the totals and mean gap for each user in the log, without imputation for single visits."""
    return compute_user_totals(sessions).withColumn("mean_gap_hours", mean_gap_hours())


def visit_days(sessions: DataFrame) -> DataFrame:
    """Return distinct `(user_id, day)` pairs with a visit. Rows per user are bounded by the number of calendar days."""
    return (
        filter_visits(sessions).select("user_id", day_of("ts").alias("day")).distinct()
    )


def aggregate_daily_visits(sessions: DataFrame) -> DataFrame:
    """Aggregate visits by user and date into the first timestamp, session count and visit count."""
    return (
        filter_visits(sessions)
        .groupBy("user_id", day_of("ts").alias("visit_date"))
        .agg(*session_totals())
        .select("user_id", "visit_date", "first_ts", "n_sessions", "n_visits")
    )


def session_gaps(sessions: DataFrame, unit: timedelta | None = None) -> DataFrame:
    """Number each user's sessions chronologically and add the hours and days since the previous session.

    Both gaps use truncated timestamps. If `unit` is given, also add the exact `gap` in that unit.
    """
    user_sessions = drop_null_users(sessions).select("user_id", "ts", "visited")
    numbered = add_row_numbers(
        user_sessions,
        ["ts", "visited"],
        epoch_hours("ts"),
        HotKeys.find(user_sessions, "user_id"),
    )
    previous_ts = F.coalesce("previous", "ts")
    return numbered.select(
        "user_id",
        "seq",
        "ts",
        "visited",
        (epoch_hours("ts") - epoch_hours(previous_ts)).alias("gap_hours"),
        F.datediff(day_of("ts"), day_of(previous_ts)).alias("gap_days"),
        *(
            []
            if unit is None
            else [
                seconds_to_units(seconds_between(previous_ts, "ts"), unit).alias("gap")
            ]
        ),
    )


def compute_visit_gaps(sessions: DataFrame, user_lookup: DataFrame) -> DataFrame:
    """Compute the exact `gap_hours` between consecutive distinct visit timestamps, joined to `user_lookup`."""

    def add_previous_ts(
        visits: DataFrame, time_bucket: Column | None = None
    ) -> DataFrame:
        return add_running_aggregates(
            visits, ["user_id"], ["ts"], {"previous": running_max("ts")}, time_bucket
        )

    hot_keys = HotKeys.find(drop_null_users(sessions), "user_id")
    user_lookup = materialize(user_lookup) if hot_keys else user_lookup
    visit_pairs = hot_keys.route(
        filter_visits(sessions).select("user_id", "ts"),
        ordinary=lambda visits: add_previous_ts(visits).join(user_lookup, "user_id"),
        hot=lambda visits: add_previous_ts(visits.distinct(), epoch_hours("ts")).join(
            hot_keys.broadcast(user_lookup), "user_id"
        ),
    )
    gap_hours = seconds_between("previous", "ts").cast("double") / SECONDS_PER_HOUR
    return visit_pairs.filter(F.col("previous") < F.col("ts")).select(
        *user_lookup.columns, gap_hours.alias("gap_hours")
    )
