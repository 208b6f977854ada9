"""Sessionize a stream of user actions by inactivity gap.

`session_window` is avoided because it needs a watermark to emit results and sends all of a hot user's actions
to a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.functions.times import duration, epoch_minutes
from regulars.incremental.ledger import Ledger
from regulars.sources.batch_table import BatchTable
from regulars.sources.schemas import PRODUCT_ACTIONS_SCHEMA
from regulars.sources.storage import register_run_settings
from regulars.streaming.job import StreamJob


def build_action_intervals(actions: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate actions into one interval per user and time bucket.

    Buckets are `gap_minutes` wide, so a user's actions within a bucket always belong to the same session.
    """
    return (
        actions.groupBy(
            "user_id", F.floor(epoch_minutes("ts") / gap_minutes).alias("stretch")
        )
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_actions"),
        )
        .drop("stretch")
    )


def merge_intervals(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each user's intervals that overlap or are at most `gap_minutes` apart."""
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    max_previous_end = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause",
            F.col("start_ts") > max_previous_end + duration(minutes=gap_minutes),
        )
        .withColumn("spell", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "spell")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_actions").alias("n_actions"),
        )
        .drop("spell")
    )


class WorkingSpells(StreamJob):
    """Maintains sessions as `(user_id, start_ts, end_ts, n_actions)` rows in the `spells` table.

    A late-arriving action can extend a stored session or merge two of them.
    """

    inputs = (PRODUCT_ACTIONS_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        register_run_settings(spark, folder, {"gap_minutes": gap_minutes})
        self._gap_minutes = gap_minutes
        self.actions = Ledger(
            spark, f"{folder}/actions", "action_id long, user_id long, ts timestamp_ntz"
        )
        schema = (
            "user_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, n_actions long"
        )
        self.spells = BatchTable(
            spark, f"{folder}/spells", schema, key=["user_id", "start_ts"]
        )

    def prepare(self, actions: DataFrame) -> DataFrame:
        return actions.select(*self.actions.schema.names).dropna()

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        self.actions.add(batch_df, batch_number)
        new_actions = self.actions.written_after(self.spells.last_batch)
        gap = duration(minutes=self._gap_minutes)
        time_bounds = new_actions.groupBy("user_id").agg(
            (F.min("ts") - gap).alias("from_ts"), (F.max("ts") + gap).alias("to_ts")
        )
        affected_sessions = (
            self.spells.lookup(time_bounds.select("user_id"))
            .join(time_bounds, "user_id")
            .filter(
                (F.col("end_ts") >= F.col("from_ts"))
                & (F.col("start_ts") <= F.col("to_ts"))
            )
            .drop("from_ts", "to_ts")
        )
        merged = merge_intervals(
            affected_sessions.unionByName(
                build_action_intervals(new_actions, self._gap_minutes)
            ),
            self._gap_minutes,
        )
        self.spells.commit(merged, batch_number, remove=affected_sessions)

    def read(self) -> DataFrame:
        return self.spells.read()
