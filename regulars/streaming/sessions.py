"""Streaming jobs that ingest sessions and maintain per-user and daily aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.incremental.daily_totals import DailyTotals
from regulars.incremental.ledger import Ledger
from regulars.operators.sessions import (
    intersession_mu,
    compute_user_totals,
    drop_null_users,
)
from regulars.sources.batch_table import BatchTable
from regulars.sources.schemas import ENGAGEMENT_SCHEMA, ENGAGEMENT_FEED_SCHEMA
from regulars.streaming.job import AggregatingJob, StreamJob


class SessionLanding(StreamJob):
    """Ingests and deduplicates the session feed, quarantining records with a null `user_id`."""

    inputs = (ENGAGEMENT_FEED_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sessions = Ledger(spark, f"{folder}/sessions", ENGAGEMENT_FEED_SCHEMA)
        self.quarantine = Ledger(spark, f"{folder}/quarantine", ENGAGEMENT_FEED_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        self.sessions.add(drop_null_users(batch_df), batch_number)
        self.quarantine.add(batch_df.filter(F.col("user_id").isNull()), batch_number)

    def read(self) -> DataFrame:
        return self.sessions.read()


class VisitStats(AggregatingJob):
    """Maintains each user's visit count and mean time between sessions. The state holds four values per user."""

    inputs = (ENGAGEMENT_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "user_id long, n_sessions long, n_visits long, last_ts timestamp_ntz, intersession_mu double"
        self.stats = BatchTable(spark, f"{folder}/visit_stats", schema, key=["user_id"])

    def prepare(self, sessions: DataFrame) -> DataFrame:
        return compute_user_totals(sessions).withColumn(
            "intersession_mu", intersession_mu()
        )

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        self.stats.commit(batch_df, batch_number)

    def read(self) -> DataFrame:
        return self.stats.read()


class DailyActivity(StreamJob):
    """Maintains visit counts and exact distinct user counts by day and signup source."""

    inputs = (ENGAGEMENT_FEED_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder)
        self.totals = DailyTotals(spark, folder, users)

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        self.totals.apply(batch_df)

    def read(self) -> DataFrame:
        return self.totals.read()
