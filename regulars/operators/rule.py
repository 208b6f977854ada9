"""The adoption rule: a minimum number of visits within a given number of days.

The rule is evaluated on one row per user and day, never on individual sessions. Spark builds those rows with
partial aggregation, so even a service account with billions of sessions is reduced to one row per day.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.times import business_day_number, day_of
from regulars.operators.sessions import merged_totals, session_totals, drop_null_users

ADOPTED, SPORADIC, LOW = SEGMENTS = ("adopted", "sporadic", "low")
# Report placeholder for users who have no sessions and therefore no segment.
NO_SEGMENT = "none"


def user_days(sessions: DataFrame) -> DataFrame:
    """Aggregate by user and `day` into session totals, a count of non-null `visited` values and a visit flag."""
    return (
        drop_null_users(sessions)
        .groupBy("user_id", day_of("ts").alias("day"))
        .agg(
            *session_totals(),
            F.count("visited").alias("n_recorded"),
            (F.count_if(F.col("visited") > 0) > 0).alias("has_visit"),
        )
    )


def merge_user_days(daily_totals: DataFrame) -> DataFrame:
    """Merge partial `user_days` aggregates computed from different parts of a log."""
    return daily_totals.groupBy("user_id", "day").agg(
        *merged_totals(),
        F.sum("n_recorded").alias("n_recorded"),
        F.bool_or("has_visit").alias("has_visit"),
    )


@dataclass(frozen=True)
class AdoptionRule:
    """Segments users as low (fewer than `min_visits` visits), else adopted (has a burst), else sporadic.

    A burst is a sequence of sessions whose first and last dates are at most `max_days` apart. Under the default
    (*coded*) rule, it requires `min_visits` sessions if it starts at the user's first session and
    `min_visits + 1` otherwise. Every session with a non-null `visited` counts towards it.

    any_window: `min_visits` sessions form a burst anywhere in the history.
    distinct_days: count distinct days with a visit instead of both sessions and visits.
    business_days: only Monday to Friday count towards `max_days`.
    include_inactive: segment accounts with no sessions as low instead of leaving them unsegmented.
    """

    min_visits: int = 3
    max_days: int = 7
    any_window: bool = False
    distinct_days: bool = False
    business_days: bool = False
    include_inactive: bool = False

    def __post_init__(self) -> None:
        if self.min_visits < 1 or self.max_days < 0:
            raise ValueError("min_visits must be at least 1, and max_days at least 0")

    @classmethod
    def documented(cls, min_visits: int = 3, max_days: int = 7) -> "AdoptionRule":
        """Return the documented rule: by default, any three active days within a week, applied to every account."""
        return cls(
            min_visits,
            max_days,
            any_window=True,
            distinct_days=True,
            include_inactive=True,
        )

    def visits(self) -> Column:
        """Return a `user_days` row's contribution to the visit total that is compared with `min_visits`."""
        return (
            F.col("has_visit").cast("long") if self.distinct_days else F.col("n_visits")
        )

    def places(self) -> Column:
        """Return a `user_days` row's contribution to the burst size."""
        return (
            F.col("has_visit").cast("long")
            if self.distinct_days
            else F.col("n_recorded")
        )

    def places_so_far(self) -> Column:
        user_window = Window.partitionBy("user_id").orderBy(F.unix_date("day"))
        return F.sum(self.places()).over(
            user_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def burst_size(self) -> Column:
        """Return the largest `min_visits` satisfied by the `max_days` window ending at a `user_days` row."""
        day_index = (
            business_day_number("day") if self.business_days else F.unix_date("day")
        )
        expired_window = (
            Window.partitionBy("user_id")
            .orderBy(day_index)
            .rangeBetween(Window.unboundedPreceding, -self.max_days - 1)
        )
        n_expired = F.coalesce(F.sum(self.places()).over(expired_window), F.lit(0))
        n_recent = self.places_so_far() - n_expired
        return n_recent if self.any_window else n_recent - F.least(n_expired, F.lit(1))

    def segment(self, visits: Column, max_burst_size: Column) -> Column:
        return (
            F.when(visits < self.min_visits, LOW)
            .when(max_burst_size >= self.min_visits, ADOPTED)
            .otherwise(SPORADIC)
        )
