"""Match the signup stream with the session stream to track user activation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.times import duration, epoch_hours
from regulars.incremental.accounts import is_not_deleted
from regulars.incremental.ledger import Ledger
from regulars.operators.running import add_running_aggregates, running_min, running_sum
from regulars.operators.sessions import filter_visits
from regulars.operators.skew import HotKeys, lookup_join
from regulars.sources.batch_table import BatchTable
from regulars.sources.schemas import ENGAGEMENT_FEED_SCHEMA, USER_UPDATES_SCHEMA
from regulars.sources.storage import Scratch, register_run_settings
from regulars.streaming.job import StreamJob


def add_post_signup_visits(
    signups: DataFrame, visits: DataFrame, hours: int, scratch: Scratch
) -> DataFrame:
    """Add `n_sessions` and `first_visit_ts` for the user's visits in the `hours` starting at `creation_time`.

    A user may have many signups and many visits, so this avoids a many-to-many join. The window boundaries
    are unioned with the user's visits, and the count is the difference between the reverse running totals
    at the start and end of each window.
    """
    start = F.col("creation_time")
    keys = ["user_id", "creation_time"]
    bounds = (
        signups.select(*keys)
        .distinct()
        .withColumn("ts", F.explode(F.array(start, start + duration(hours))))
    )
    counts = visits.groupBy("user_id", "ts").agg(F.count("*").alias("n"))
    timeline, metrics = scratch.store_measured(
        bounds.unionByName(counts, allowMissingColumns=True), n_rows=F.count("*")
    )

    def add_remaining_visits(
        df: DataFrame, time_bucket: Column | None = None
    ) -> DataFrame:
        aggregates = {
            "to_come": running_sum("n"),
            "next_ts": running_min(F.when(start.isNull(), F.col("ts"))),
        }
        return add_running_aggregates(
            df,
            ["user_id"],
            [F.desc("ts"), start.asc_nulls_first()],
            aggregates,
            time_bucket,
        )

    is_window_start = F.col("ts") == start
    window_stats = (
        HotKeys.find(timeline, "user_id", **metrics)
        .route(
            timeline,
            ordinary=add_remaining_visits,
            hot=lambda df: add_remaining_visits(df, -epoch_hours("ts")),
        )
        .filter(start.isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum(
                F.when(is_window_start, F.col("to_come")).otherwise(-F.col("to_come"))
            ).alias("n_sessions"),
            F.min(
                F.when(F.col("next_ts") < start + duration(hours), F.col("next_ts"))
            ).alias("first_visit_ts"),
        )
    )
    return HotKeys.find(signups, *keys).join(signups, window_stats)


class SignupActivation(StreamJob):
    """Track visits in the first `hours` after each signup. Signups and visits may arrive in either order."""

    inputs = (USER_UPDATES_SCHEMA, ENGAGEMENT_FEED_SCHEMA)

    def __init__(self, spark: SparkSession, folder: str, hours: int = 168):
        super().__init__(spark, folder)
        if hours < 1:
            raise ValueError("the window after a signup lasts at least one hour")
        register_run_settings(spark, folder, {"hours": hours})
        self._hours = hours
        signup_ddl = "update_id long, user_id long, creation_time timestamp_ntz"
        visit_ddl = "record_id long, user_id long, ts timestamp_ntz"
        self.signups = Ledger(
            spark, f"{folder}/signups", signup_ddl, cluster_by="user_id"
        )
        self.visits = Ledger(spark, f"{folder}/visits", visit_ddl, cluster_by="user_id")
        self.activation = BatchTable(
            spark,
            f"{folder}/activation",
            f"{signup_ddl}, n_sessions long, first_visit_ts timestamp_ntz",
            ["update_id"],
        )

    def prepare(self, user_updates: DataFrame, engagement_feed: DataFrame) -> DataFrame:
        signups = user_updates.filter(
            (F.col("updated_at") == F.col("creation_time")) & is_not_deleted()
        )
        return signups.select(*self.signups.schema.names).unionByName(
            filter_visits(engagement_feed).select(*self.visits.schema.names),
            allowMissingColumns=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.signups.add(batch_df.filter(F.col("update_id").isNotNull()), batch_id)
        self.visits.add(batch_df.filter(F.col("record_id").isNotNull()), batch_id)
        event_ts = F.coalesce("ts", "creation_time")
        window_duration = duration(self._hours)
        time_ranges = batch_df.groupBy("user_id").agg(
            F.min(event_ts).alias("from_ts"), F.max(event_ts).alias("to_ts")
        )
        with Scratch(self.spark) as scratch:
            affected, metrics = scratch.store_measured(
                lookup_join(self.signups.near(batch_df), time_ranges, ["user_id"])
                .filter(
                    F.col("creation_time").between(
                        F.col("from_ts") - window_duration, F.col("to_ts")
                    )
                )
                .drop("from_ts", "to_ts"),
                earliest=F.min("creation_time").cast("string"),
            )
            recent = self.visits.near(affected).filter(
                F.col("ts") >= F.lit(metrics["earliest"]).cast("timestamp_ntz")
            )
            visits = lookup_join(
                recent, affected.select("user_id").distinct(), ["user_id"], "left_semi"
            )
            self.activation.commit(
                add_post_signup_visits(affected, visits, self._hours, scratch), batch_id
            )

    def read(self) -> DataFrame:
        return self.activation.read()
