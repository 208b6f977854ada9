"""Incremental daily visit and user counts that handle sessions arriving even years late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.times import day_of
from regulars.incremental.ledger import Ledger
from regulars.operators.sessions import filter_visits
from regulars.sources.batch_table import BatchTable
from regulars.sources.schemas import ENGAGEMENT_FEED_SCHEMA

_COUNT_COLUMNS = ("n_sessions", "n_visits", "n_users")


class DailyTotals:
    """Maintains `n_sessions`, `n_visits` and exact distinct `n_users` per `day`.

    If `users` is given, totals are also grouped by signup `source`. A user is counted only in the first batch that
    contains them for a given day, so all three counts are additive and a batch rewrites only the affected days.
    """

    def __init__(
        self, spark: SparkSession, folder: str, users: DataFrame | None = None
    ):
        self._users = users
        self._key = ["day"] if users is None else ["day", "source"]
        schema_ddl = "day date, " + ("" if users is None else "source string, ")
        schema_ddl += ", ".join(f"{col_name} long" for col_name in _COUNT_COLUMNS)
        self.ledger = Ledger(spark, f"{folder}/feed", ENGAGEMENT_FEED_SCHEMA)
        self.user_days = BatchTable(
            spark,
            f"{folder}/user_days",
            f"user_id long, {schema_ddl}, month date",
            partition_by=["month"],
        )
        self.totals = BatchTable(
            spark, f"{folder}/daily_totals", schema_ddl, key=self._key
        )

    def load(self, sessions: DataFrame) -> None:
        """Load the initial totals from the session history, unless they already exist."""
        self._commit_user_days(
            self._per_user_day(sessions).withColumn("n_users", F.lit(1)), batch=0
        )
        self._add_to_totals(batch=0)

    def apply(self, feed: DataFrame) -> None:
        """Add the feed's visits to the totals, skipping records that were already ingested."""
        batch = self.ledger.add(filter_visits(feed))
        new_records = self.ledger.written_after(self.user_days.last_batch)
        existing = self.user_days.read()
        if self.user_days.last_batch >= 0:
            months = (
                new_records.select(F.trunc(day_of("ts"), "month")).distinct().collect()
            )
            existing = existing.filter(
                F.col("month").isin([month for (month,) in months])
            )
        join_keys = ["day", "user_id"]
        already_counted = (
            existing.filter(F.col("n_users") == 1)
            .join(
                new_records.select(day_of("ts").alias("day"), "user_id").distinct(),
                join_keys,
                "left_semi",
            )
            .select(*join_keys, F.lit(0).alias("n_users"))
        )
        self._commit_user_days(
            self._per_user_day(new_records)
            .join(already_counted, join_keys, "left")
            .fillna(1, ["n_users"]),
            batch,
        )
        self._add_to_totals(batch)

    def read(self) -> DataFrame:
        return self.totals.read()

    def _per_user_day(self, sessions: DataFrame) -> DataFrame:
        user_days = (
            filter_visits(sessions)
            .groupBy(day_of("ts").alias("day"), "user_id")
            .agg(F.count("*").alias("n_sessions"), F.sum("visited").alias("n_visits"))
        )
        if self._users is None:
            return user_days
        sources = self._users.select(
            "user_id", F.col("creation_source").alias("source")
        )
        return user_days.join(sources, "user_id", "left").fillna("unknown", ["source"])

    def _commit_user_days(self, user_days: DataFrame, batch: int) -> None:
        by_month = user_days.withColumn("month", F.trunc("day", "month")).hint(
            "rebalance", "month"
        )
        self.user_days.commit(by_month, batch)

    def _add_to_totals(self, batch: int) -> None:
        def sum_counts(df: DataFrame) -> DataFrame:
            return df.groupBy(*self._key).agg(
                *(F.sum(col_name).alias(col_name) for col_name in _COUNT_COLUMNS)
            )

        deltas = sum_counts(self.user_days.written_after(self.totals.last_batch))
        self.totals.commit(
            sum_counts(
                deltas.unionByName(self.totals.lookup(deltas.select(*self._key)))
            ),
            batch,
        )


def backfill(totals: DailyTotals, feed: DataFrame) -> DataFrame:
    """Apply a feed and return the before and after visit and user counts for each changed day."""

    def select_counts(df: DataFrame, suffix: str) -> DataFrame:
        return df.drop("n_sessions").withColumnsRenamed(
            {"n_visits": f"visits_{suffix}", "n_users": f"users_{suffix}"}
        )

    before = select_counts(totals.read(), "before")
    last_batch = totals.totals.last_batch
    totals.apply(feed)
    after = select_counts(totals.totals.written_after(last_batch), "after")
    return before.join(after, totals.totals.key, "right").fillna(0)
