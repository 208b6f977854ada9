"""Skew-aware operations on groups of rows, with low disk usage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.operators.skew import HotKeys, get_hot_key_threshold
from regulars.session import get_shuffle_partitions
from regulars.sources.storage import Scratch

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_HOT_ROWS = 250


class StagingTables(Scratch):
    """Intermediate tables whose shuffle files are deleted as soon as the table is written.

    A job's peak disk usage then depends on its largest step rather than the sum of all its steps.
    """

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return super().store(df, partition_by)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


def find_hot_keys(df: DataFrame, key: str, n_rows: int) -> HotKeys:
    """Find keys whose row count exceeds the session's hot key threshold or the average shuffle partition size."""
    spark = df.sparkSession
    threshold = min(
        get_hot_key_threshold(spark),
        max(_MIN_HOT_ROWS, n_rows // get_shuffle_partitions(spark)),
    )
    return HotKeys.find(df, key, n_rows=n_rows, threshold=threshold)


def with_group_aggregates(
    df: DataFrame, n_rows: int, key: str, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregate columns to every row.

    Ordinary keys use a window, which takes one shuffle. Hot keys use a broadcast join, so their rows aren't shuffled.
    """

    def aggregate_over_window(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumns(
            {
                name: expr.over(Window.partitionBy(key))
                for name, expr in aggregates.items()
            }
        )

    def aggregate_and_broadcast(subset_df: DataFrame) -> DataFrame:
        aggregated_df = subset_df.groupBy(key).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return subset_df.join(hot_keys.broadcast(aggregated_df), key)

    hot_keys = find_hot_keys(df, key, n_rows)
    return hot_keys.route(df, aggregate_over_window, aggregate_and_broadcast)


def filter_shared_buckets(
    df: DataFrame, n_rows: int, **aggregates: Column
) -> DataFrame:
    """Keep rows whose `bucket` has more than one row, adding `bucket_size` and any other per-bucket aggregates."""
    counted_df = with_group_aggregates(
        df, n_rows, "bucket", bucket_size=F.count("*"), **aggregates
    )
    return counted_df.filter(F.col("bucket_size") > 1)


def tile_count(rows_per_tile: int, size_col: str = "bucket_size") -> Column:
    """Return the number of tiles of about `rows_per_tile` rows to split a bucket into."""
    return F.ceil(F.col(size_col) / rows_per_tile).cast("int")
