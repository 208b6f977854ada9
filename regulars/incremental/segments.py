"""Incremental cohort assignment from new and late-arriving sessions."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.incremental.ledger import Ledger
from regulars.operators.cohorts import score_user_days
from regulars.operators.rule import NO_SEGMENT, AdoptionRule, merge_user_days, user_days
from regulars.sources.batch_table import BatchTable
from regulars.sources.schemas import ENGAGEMENT_SCHEMA, ENGAGEMENT_FEED_SCHEMA
from regulars.sources.storage import register_run_settings
from regulars.sources.tables import create_small_table


class SegmentTable:
    """Stores user scores and the `user_days` they are computed from.

    A late session can change a user's first window, so affected users are rescored from their full daily history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: AdoptionRule = AdoptionRule()
    ):
        register_run_settings(spark, folder, asdict(rule))
        self._rule = rule
        self.ledger = Ledger(spark, f"{folder}/feed", ENGAGEMENT_FEED_SCHEMA)
        user_days_schema = user_days(
            create_small_table(spark, [], ENGAGEMENT_SCHEMA)
        ).schema
        self.days = BatchTable(
            spark, f"{folder}/user_days", user_days_schema, cluster_by="user_id"
        )
        self.scores = BatchTable(
            spark,
            f"{folder}/scores",
            "user_id long, adopted boolean, segment string",
            key=["user_id"],
        )

    def load(self, sessions: DataFrame) -> None:
        """Load the initial scores, unless they already exist."""
        self.days.commit(user_days(sessions), batch=0)
        self.scores.commit(score_user_days(self.days.read(), self._rule), batch=0)

    def apply(self, feed: DataFrame) -> DataFrame:
        """Rescore users with new records and return `(user_id, old_segment, new_segment)` for each segment change."""
        batch = self.ledger.add(feed)
        self.days.commit(
            user_days(self.ledger.written_after(self.days.last_batch)), batch
        )
        last_scored_batch = self.scores.last_batch
        affected_users = (
            self.days.written_after(last_scored_batch).select("user_id").distinct()
        )
        old_segments = self.scores.lookup(affected_users).select(
            "user_id", F.col("segment").alias("old_segment")
        )
        affected_user_days = merge_user_days(
            self.days.lookup(affected_users).repartition("user_id")
        )
        self.scores.commit(score_user_days(affected_user_days, self._rule), batch)
        return (
            self.scores.written_after(last_scored_batch)
            .join(old_segments, "user_id", "left")
            .fillna(NO_SEGMENT, ["old_segment"])
            .select("user_id", "old_segment", F.col("segment").alias("new_segment"))
            .filter(F.col("old_segment") != F.col("new_segment"))
        )

    def read(self) -> DataFrame:
        return self.scores.read()
