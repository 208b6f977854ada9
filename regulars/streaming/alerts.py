"""Streaming jobs that emit user adoption events and inactivity alerts.

Both jobs keep each user's distinct visit dates as state, which is bounded to one entry per calendar day.
A user's results are recomputed from those dates on every new visit, so late-arriving visits correct
earlier results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.times import day_of
from regulars.operators.sessions import filter_visits
from regulars.sources.batch_table import BatchTable
from regulars.sources.schemas import ENGAGEMENT_SCHEMA
from regulars.sources.storage import register_run_settings
from regulars.streaming.job import AggregatingJob


def _collect_visit_dates() -> Column:
    return F.sort_array(
        F.collect_set(F.when(F.col("visited") > 0, day_of("ts")))
    ).alias("dates")


class AdoptionEvents(AggregatingJob):
    """Store `(user_id, adopted_on, window_start)` once a user has `min_visits` visit dates within `max_days`.

    Each batch of `events` contains only new or updated rows, so `written_after` serves as a change feed.
    """

    inputs = (ENGAGEMENT_SCHEMA,)

    def __init__(
        self, spark: SparkSession, folder: str, min_visits: int = 3, max_days: int = 7
    ):
        super().__init__(spark, folder)
        register_run_settings(
            spark, folder, {"min_visits": min_visits, "max_days": max_days}
        )
        self._min_visits = min_visits
        self._max_days = max_days
        schema = "user_id long, adopted_on date, window_start date"
        self.events = BatchTable(
            spark, f"{folder}/adoption_events", schema, key=["user_id"]
        )

    def prepare(self, sessions: DataFrame) -> DataFrame:
        def build_window(end_date: Column, index: Column) -> Column:
            start_date = F.get("dates", index - (self._min_visits - 1))
            return F.struct(
                end_date.alias("adopted_on"), start_date.alias("window_start")
            )

        def is_adoption_window(window: Column) -> Column:
            return (
                F.datediff(window["adopted_on"], window["window_start"])
                <= self._max_days
            )

        adoption_windows = F.filter(
            F.transform("dates", build_window), is_adoption_window
        )
        visit_dates = (
            filter_visits(sessions).groupBy("user_id").agg(_collect_visit_dates())
        )
        return visit_dates.select("user_id", F.inline(F.slice(adoption_windows, 1, 1)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_events = self.events.lookup(batch_df.select("user_id"))
        self.events.commit(
            batch_df.join(existing_events, batch_df.columns, "left_anti"), batch_id
        )

    def read(self) -> DataFrame:
        return self.events.read()


class InactivityAlerts(AggregatingJob):
    """Store an alert when an account at least `min_account_days` old goes `silent_days` without a visit.

    `silences` holds all candidate alerts, both due and pending. `alerts` holds those dated before the latest
    event date, which is tracked in `clock`. Any user's events advance the clock, so alerts also fire for users
    who never return. `agenda` indexes pending alerts by date to avoid a full scan of `silences` when the
    clock advances.
    """

    inputs = (ENGAGEMENT_SCHEMA,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        users: DataFrame,
        silent_days: int = 14,
        min_account_days: int = 30,
    ):
        super().__init__(spark, folder)
        register_run_settings(
            spark,
            folder,
            {"silent_days": silent_days, "min_account_days": min_account_days},
        )
        self._users = users
        self._silent_days = silent_days
        self._min_account_days = min_account_days
        schema = "user_id long, last_visit_on date, alert_on date, returned_on date"
        self.silences = BatchTable(spark, f"{folder}/silences", schema, key=["user_id"])
        self.alerts = BatchTable(spark, f"{folder}/alerts", schema, key=["user_id"])
        self.agenda = BatchTable(
            spark,
            f"{folder}/agenda",
            "user_id long, alert_on date",
            cluster_by="alert_on",
        )
        self.clock = BatchTable(spark, f"{folder}/clock", "today date")

    def prepare(self, sessions: DataFrame) -> DataFrame:
        # Keep rows with no user or no visit, because they also advance the event-time clock.
        return sessions.groupBy("user_id").agg(
            _collect_visit_dates(), day_of(F.max("ts")).alias("today")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_clock = self.clock.read()
        batch_clock = batch_df.agg(F.max("today").alias("today"))
        clock_dates = prev_clock.withColumn("was", F.col("today")).unionByName(
            batch_clock, allowMissingColumns=True
        )
        prev_date, today = (
            F.lit(day).cast("date")
            for day in clock_dates.agg(F.max("was"), F.max("today")).first()
        )

        batch_users = batch_df.select("user_id").dropna()
        self.silences.commit(self._silences(batch_df), batch_id, remove=batch_users)
        is_due = F.col("alert_on") < today
        self.agenda.commit(
            self.silences.written_after(self.agenda.last_batch).filter(~is_due),
            batch_id,
        )
        due_dates = (
            self.spark.range(1)
            .select(F.explode(F.sequence(prev_date, today)).alias("alert_on"))
            .filter(is_due)
        )
        gaps = self.silences.lookup(
            batch_users.unionByName(self.agenda.lookup(due_dates).select("user_id"))
        )
        affected = batch_users.unionByName(
            gaps.filter(is_due & (F.col("alert_on") >= prev_date)).select("user_id")
        )
        self.alerts.commit(
            gaps.filter(is_due).join(affected, "user_id", "left_semi"),
            batch_id,
            remove=batch_users,
        )
        # Commit the clock last so that a retry still sees the previous date and finds the same due alerts.
        self.clock.commit(batch_clock, batch_id)

    def _silences(self, visit_dates: DataFrame) -> DataFrame:
        def build_inactivity_gap(visit_date: Column, index: Column) -> Column:
            return F.struct(
                visit_date.alias("last_visit_on"),
                F.date_add(visit_date, self._silent_days).alias("alert_on"),
                F.get("dates", index + 1).alias("returned_on"),
            )

        account_age_days = F.datediff("alert_on", day_of("creation_time"))
        return (
            visit_dates.join(self._users.select("user_id", "creation_time"), "user_id")
            .select(
                "user_id",
                "creation_time",
                F.inline(F.transform("dates", build_inactivity_gap)),
            )
            .filter(
                F.col("returned_on").isNull()
                | (F.col("returned_on") > F.col("alert_on"))
            )
            .filter(
                account_age_days.isNull() | (account_age_days >= self._min_account_days)
            )
        )

    def read(self) -> DataFrame:
        return self.alerts.read()
