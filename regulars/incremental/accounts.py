"""Incremental account table that handles late or duplicate inserts, updates and deletes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.sources.batch_table import BatchTable
from regulars.sources.schemas import USER_UPDATES_SCHEMA, USERS_SCHEMA


def version() -> Column:
    """Return the sort key for an account's changes. Nulls sort first, so any change supersedes the initial load."""
    return F.struct("updated_at", "update_id")


def users_to_changes(users: DataFrame) -> DataFrame:
    """Convert user rows to change records with a null version."""
    return users.withColumns(
        {
            field.name: F.lit(None).cast(field.dataType)
            for field in USER_UPDATES_SCHEMA
            if field.name not in USERS_SCHEMA.names
        }
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per account. Spark applies the limit within each partition before the shuffle."""
    row_num = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("updated_at"), F.desc("update_id"))
    )
    return changes.withColumn("age", row_num).filter(F.col("age") == 1).drop("age")


def is_not_deleted() -> Column:
    """Return true unless the change is a delete. A null `is_deleted` is treated as false."""
    return ~F.col("is_deleted").eqNullSafe(True)


class AccountTable:
    """Stores the latest change per account, including tombstones so that older changes can't undo a delete."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(
            spark, f"{folder}/accounts", USER_UPDATES_SCHEMA, key=["user_id"]
        )

    def load(self, users: DataFrame) -> None:
        """Run the initial load, unless the table already exists."""
        self.table.commit(users_to_changes(users), batch=0)

    def merge(self, changes: DataFrame) -> None:
        """Upsert each account's latest change if the account is new or the change is newer than the stored version."""
        existing = self.table.lookup(changes.select("user_id").distinct()).select(
            "user_id", version().alias("stored")
        )
        self.table.commit(
            get_latest_changes(changes)
            .join(existing, "user_id", "left")
            .filter(F.col("stored").isNull() | (version() > F.col("stored")))
        )

    def read(self) -> DataFrame:
        return self.table.read().filter(is_not_deleted()).select(*USERS_SCHEMA.names)
