"""Data skew handling: spread hot keys (a service account, the largest organisation, one huge file) across tasks.

Joins, windows and row expansion need this. Aggregations don't, since Spark partially aggregates before the shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from regulars.session import get_broadcast_threshold, get_shuffle_partitions
from regulars.sources.storage import Scratch
from regulars.sources.tables import create_small_table

Transform = Callable[[DataFrame], DataFrame]

HOT_KEY_ROWS_SETTING = "spark.regulars.hotKeyRows"

_SAMPLED_ROWS_PER_HOT_KEY = 100
_REPEATS_PER_CHUNK = 10_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is spread across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, "100000"))


@dataclass(frozen=True)
class HotKeys:
    """Key values that have too many rows for a single task.

    Classifying a key as hot affects only how its rows are partitioned, never the result.
    """

    columns: dict[str, DataType]
    tasks_by_hash: dict[int, int]

    @classmethod
    def find(
        cls,
        df: DataFrame,
        *columns: str,
        n_rows: int | None = None,
        threshold: int | None = None,
    ) -> "HotKeys":
        """Detect hot keys by sampling. Pass `n_rows`, if known, to skip the sampling job for small tables.

        A key is hot if it has at least `threshold` rows, which defaults to the session setting. At most
        `max(1000, shuffle partitions)` keys are kept, which bounds the data collected and broadcast. Any key
        beyond that limit has fewer rows than an average partition.
        """
        threshold = threshold or get_hot_key_threshold(df.sparkSession)
        n_partitions = get_shuffle_partitions(df.sparkSession)
        key_types = {name: df.schema[name].dataType for name in columns}
        if n_rows is not None and n_rows < threshold:
            return cls(key_types, {})
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        top_keys = (
            df.select(*columns)
            .sample(fraction=fraction, seed=0)
            .groupBy(F.xxhash64(*columns).alias("key_hash"))
            .agg((F.count("*") / fraction / threshold).alias("excess"))
            .filter(F.col("excess") >= 1)
            .orderBy(F.desc("excess"))
            .limit(max(1000, n_partitions))
            .collect()
        )
        return cls(
            key_types,
            {
                key_hash: min(4 * n_partitions, math.ceil(8 * skew_ratio))
                for key_hash, skew_ratio in top_keys
            },
        )

    def __bool__(self) -> bool:
        return bool(self.tasks_by_hash)

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        hot_keys = create_small_table(
            df.sparkSession, self.tasks_by_hash.items(), "_key_hash long, _tasks int"
        )
        # Cast first: equal keys only produce the same hash if their data types match.
        key_hash = F.xxhash64(
            *(
                F.col(name).try_cast(data_type)
                for name, data_type in self.columns.items()
            )
        )
        return df.join(F.broadcast(hot_keys), key_hash == F.col("_key_hash"), how)

    def route(self, df: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply the skew-aware `hot` transform to hot keys and the cheaper `ordinary` to the rest, then union them."""
        if not self:
            return ordinary(df)
        return ordinary(self._match(df, "left_anti")).unionByName(
            hot(self._match(df, "left_semi"))
        )

    def only(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a hot key."""
        return self._match(df, "left_semi")

    def broadcast(self, lookup: DataFrame) -> DataFrame:
        """Broadcast the hot-key rows of `lookup`, which must have at most one row per key so the result stays small."""
        return F.broadcast(self._match(lookup, "left_semi"))

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the key columns, salting hot keys and replicating their lookup rows for each salt value.

        `how` must be a join type that never returns unmatched lookup rows.
        """
        if not self:
            return df.join(lookup, list(self.columns), how)
        n_salts = F.coalesce("_tasks", F.lit(1))
        # Hashing the partition id also spreads duplicate rows and, unlike a random salt, is deterministic on retry.
        salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), n_salts)
        salted = self._match(df, "left").select(*df.columns, salt.alias("_salt"))
        replicated_lookup = self._match(lookup, "left").select(
            *lookup.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
        )
        return salted.join(replicated_lookup, [*self.columns, "_salt"], how).drop(
            "_salt"
        )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join, salting any skewed join keys."""
    return HotKeys.find(df, *on).join(df, lookup, how)


def broadcast_join_if_small(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table that is usually small but whose size the optimizer can't estimate.

    The lookup is materialized and measured. If it fits within the session's broadcast threshold, it is broadcast
    to avoid shuffling `df`. Otherwise this falls back to `lookup_join`.
    """
    spark = df.sparkSession
    n_bytes = F.sum(F.octet_length(F.to_json(F.struct(*lookup.columns))))
    materialized_lookup, metrics = Scratch(spark).store_measured(
        lookup, n_bytes=F.coalesce(n_bytes, F.lit(0))
    )
    if metrics["n_bytes"] <= get_broadcast_threshold(spark):
        return df.join(F.broadcast(materialized_lookup), list(on), how)
    return lookup_join(df, materialized_lookup, on, how)


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times (at least once), numbering the copies from 1 in `index_col`.

    Large counts are split into chunks and distributed round-robin, so that no single task or array holds every
    copy. The partition count is explicit because the shuffle is tiny before the expansion and would otherwise
    be coalesced into one partition.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_copies = F.col(count_col).cast("long")
    chunk_size = F.lit(_REPEATS_PER_CHUNK)
    stride = F.lit(4 * n_partitions * _REPEATS_PER_CHUNK)
    return (
        df.withColumn(
            index_col,
            F.explode(F.sequence(F.lit(1), F.least(n_copies, stride), chunk_size)),
        )
        .repartition(n_partitions, *df.columns, index_col)
        .withColumn(index_col, F.explode(F.sequence(index_col, n_copies, stride)))
        .withColumn(
            index_col,
            F.explode(
                F.sequence(
                    index_col, F.least(F.col(index_col) + chunk_size - 1, n_copies)
                )
            ),
        )
    )
