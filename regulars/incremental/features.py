"""Incremental feature table, updated from new sessions and account changes without rescanning session history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.incremental.accounts import users_to_changes, is_not_deleted
from regulars.incremental.ledger import Ledger
from regulars.operators.features import account_features, visit_features
from regulars.operators.sessions import merged_totals, compute_user_totals
from regulars.sources.batch_table import BatchTable
from regulars.sources.schemas import (
    ENGAGEMENT_SCHEMA,
    ENGAGEMENT_FEED_SCHEMA,
    USER_UPDATES_SCHEMA,
    USERS_SCHEMA,
)
from regulars.sources.tables import create_small_table

_METADATA_COLUMNS = ("updated_at", "update_id", "has_account")


def _build_account_rows(changes: DataFrame) -> DataFrame:
    """Convert change records to versioned account features. Deletes set `has_account` to false."""
    return account_features(
        changes.withColumn("has_account", is_not_deleted()).drop("is_deleted")
    )


def _build_initial_rows(users: DataFrame, sessions: DataFrame) -> DataFrame:
    return _build_account_rows(
        users_to_changes(users.select(*USERS_SCHEMA.names))
    ).join(compute_user_totals(sessions), "user_id", "full")


class FeatureTable:
    """Stores one row per user with the account's features and version, plus mergeable session totals.

    Users without an account also get a row, so their sessions are counted as soon as the account record arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        accounts = _build_account_rows(
            create_small_table(spark, [], USER_UPDATES_SCHEMA)
        )
        self._account_features = accounts.drop("user_id", *_METADATA_COLUMNS).columns
        schema = accounts.join(
            compute_user_totals(create_small_table(spark, [], ENGAGEMENT_SCHEMA)),
            "user_id",
        ).schema
        self.table = BatchTable(spark, f"{folder}/features", schema, key=["user_id"])
        self.ledger = Ledger(spark, f"{folder}/feed", ENGAGEMENT_FEED_SCHEMA)

    def load(self, users: DataFrame, sessions: DataFrame) -> None:
        """Run the initial load, unless the table already exists. Only this step reads the session history."""
        self.table.commit(_build_initial_rows(users, sessions), batch=0)

    def apply(
        self, feed: DataFrame | None = None, changes: DataFrame | None = None
    ) -> None:
        """Upsert rows for users with new sessions or a newer account change."""
        batch = self.ledger.add(
            create_small_table(self._spark, [], ENGAGEMENT_FEED_SCHEMA)
            if feed is None
            else feed
        )
        updates = compute_user_totals(self.ledger.written_after(self.table.last_batch))
        if changes is not None:
            updates = updates.unionByName(
                _build_account_rows(changes), allowMissingColumns=True
            )
        existing = self.table.lookup(updates.select("user_id").distinct()).withColumn(
            "is_stored", F.lit(True)
        )
        # Break version ties in favor of the existing row, so a replayed change is a no-op.
        account = F.struct(
            "updated_at",
            "update_id",
            "is_stored",
            "has_account",
            *self._account_features,
        )
        merged = (
            existing.unionByName(
                updates.withColumn("is_stored", F.lit(False)), allowMissingColumns=True
            )
            .groupBy("user_id")
            .agg(
                F.max(F.when(F.col("has_account").isNotNull(), account)).alias(
                    "account"
                ),
                F.bool_or(~F.col("is_stored") & (F.col("n_sessions") > 0)).alias(
                    "has_new_sessions"
                ),
                *merged_totals(),
            )
            .filter(F.col("has_new_sessions") | ~F.col("account.is_stored"))
        )
        self.table.commit(merged.select("*", "account.*"), batch)

    def read(self) -> DataFrame:
        return self._features(self.table.read())

    def changed_after(self, batch: int) -> DataFrame:
        """Return the features of accounts updated after the given batch."""
        return self._features(self.table.written_after(batch))

    def _features(self, df: DataFrame) -> DataFrame:
        return df.filter("has_account").select(
            "user_id", *self._account_features, *visit_features()
        )
