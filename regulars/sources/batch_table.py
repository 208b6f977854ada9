"""A Parquet table that supports appends, upserts and deletes in numbered batches.

Each batch is written to a new folder, `<first batch>-<last batch>-<attempt>`, and is committed once Spark writes its
`_SUCCESS` marker. A batch writes only its own rows, and an interrupted write leaves the last committed version readable.
Recommitting a batch number is a no-op, which makes a `foreachBatch` sink exactly-once. Only one writer is supported.

Large folders are hash-bucketed by the lookup column. Each bucket is a file sorted by that column,
so a lookup opens only the files that can contain the requested values.
"""

import math
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regulars.sources import storage
from regulars.sources.tables import create_small_table

BUCKET_BYTES_SETTING = "spark.regulars.bucketBytes"

_FOLDER_NAME = re.compile(r"(\d+)-(\d+)-[0-9a-f]+(?:-(\d+)-buckets)?")
# Later folders are grouped into one parent directory per batch range. Fully compacted ranges are skipped when listing.
_SHELF_BATCHES = 100
_SHELF_NAME = re.compile(r"from-(\d+)")
_MIN_BUCKETS, _MAX_BUCKETS = 4, 4096


class _Folder(NamedTuple):
    first: int
    last: int
    path: str
    n_buckets: int


class BatchTable:
    """A table written in batches. Without a `key`, batches append; with one, a batch replaces all rows for its keys.

    Key values must not be null. When the folder count exceeds `max_folders`, the newer folders are compacted into one.
    Unless the table is partitioned, large folders are bucketed by `cluster_by`, which defaults to the first key column.
    Set `large_keys` for skewed tables where a single key may have too many rows for one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        max_folders: int = 16,
        cluster_by: str | None = None,
        large_keys: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._partition_by = list(partition_by)
        self._max_folders = max_folders
        self._large_keys = large_keys
        self._cluster_by = None if partition_by else cluster_by or next(iter(key), None)
        self._stored_schema = (
            StructType(list(self.schema))
            .add("_batch", "long")
            .add("_removed", "boolean")
        )

    @property
    def last_batch(self) -> int:
        """The number of the last committed batch, or -1 if there is none."""
        return max((folder.last for folder in self._folders()), default=-1)

    def read(self) -> DataFrame:
        """Return the current rows. The oldest folder, usually by far the largest, is filtered rather than deduplicated."""
        folders = self._folders()
        df = self._scan(folders)
        if self.key and len(folders) > 1:
            changes_df = self._scan(folders[1:])
            unchanged_df = self._scan(folders[:1]).join(
                changes_df.select(*self.key), self.key, "left_anti"
            )
            df = unchanged_df.unionByName(self._latest(changes_df))
        return self._present(df)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows matching `lookup_df`, which must contain only key columns if the table has a key."""
        folders = self._folders()
        df = self._scan_near(folders, lookup_df).join(
            lookup_df, lookup_df.columns, "left_semi"
        )
        return self._present(self._latest(df) if len(folders) > 1 else df)

    def near(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the current rows whose `cluster_by` value is in `lookup_df`, for the caller to join."""
        return self._present(self._latest(self._scan_near(self._folders(), lookup_df)))

    def written_after(self, batch: int) -> DataFrame:
        """Return the current rows written after `batch`, without scanning older folders."""
        folders = [folder for folder in self._folders() if folder.last > batch]
        df = self._scan(folders).filter(F.col("_batch") > batch)
        return self._present(self._latest(df) if len(folders) > 1 else df)

    def commit(
        self, df: DataFrame, batch: int | None = None, remove: DataFrame | None = None
    ) -> None:
        """Commit a batch, using the next number by default. This is a no-op if `batch` is at or below `last_batch`.

        `remove` lists keys whose existing rows are deleted, whether or not `df` has new rows for them.
        """
        folders = self._folders()
        last_batch = folders[-1].last if folders else -1
        batch = last_batch + 1 if batch is None else batch
        if batch <= last_batch:
            return
        changes_df = df.select(*self.schema.names, F.lit(False).alias("_removed"))
        if remove is not None:
            tombstones_df = remove.select(*self.key, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df.withColumn("_batch", F.lit(batch)), batch, batch)
        if len(folders) >= self._max_folders:
            self._merge_newer_folders()

    def obsolete_folders(self) -> list[str]:
        """List superseded folders and failed attempts. They are left in place, since a reader may still be using them."""
        active_folders = self._folders()
        last_batch = self.last_batch
        return [
            folder.path
            for folder in self._attempts()
            if folder not in active_folders and folder.last <= last_batch
        ]

    def _attempts(
        self, is_covered: Callable[[int], bool] = lambda batch: False
    ) -> Iterator[_Folder]:
        """Yield folders newest first, then by widest batch range, skipping range directories whose first batch is covered."""

        def parse_folders(parent: str, names: Sequence[str]) -> list[_Folder]:
            matches = filter(None, map(_FOLDER_NAME.fullmatch, names))
            folders = [
                _Folder(
                    int(match[1]),
                    int(match[2]),
                    f"{parent}/{match[0]}",
                    int(match[3] or 1),
                )
                for match in matches
            ]
            return sorted(
                folders, key=lambda folder: (-folder.last, folder.first, folder.path)
            )

        names = storage.list_names(self.spark, self.path)
        for batch in sorted(
            (int(match[1]) for match in map(_SHELF_NAME.fullmatch, names) if match),
            reverse=True,
        ):
            if not is_covered(batch):
                yield from parse_folders(
                    self._shelf(batch),
                    storage.list_names(self.spark, self._shelf(batch)),
                )
        yield from parse_folders(self.path, names)

    def _shelf(self, batch: int) -> str:
        return (
            self.path
            if batch < _SHELF_BATCHES
            else f"{self.path}/from-{batch - batch % _SHELF_BATCHES:08d}"
        )

    def _folders(self) -> list[_Folder]:
        """Return the committed folders not superseded by compaction, oldest first."""

        def is_covered(batch: int) -> bool:
            return bool(active_folders) and batch >= active_folders[0].first

        active_folders = []
        for folder in self._attempts(is_covered):
            if not is_covered(folder.last) and storage.exists(
                self.spark, f"{folder.path}/_SUCCESS"
            ):
                active_folders.insert(0, folder)
        return active_folders

    def _bucket(self, n_buckets: int) -> Column:
        value = F.col(self._cluster_by).cast(self.schema[self._cluster_by].dataType)
        return F.pmod(F.xxhash64(value), F.lit(n_buckets))

    def _scan_near(self, folders: Sequence[_Folder], lookup_df: DataFrame) -> DataFrame:
        """Prune the scan to the lookup values' buckets, and skip Parquet pages outside their min/max range."""
        max_buckets = max((folder.n_buckets for folder in folders), default=1)
        column = self._cluster_by
        if max_buckets == 1 or column not in lookup_df.columns:
            return self._scan(folders)
        min_max_exprs = (F.min(column).cast("string"), F.max(column).cast("string"))
        buckets, *bounds = lookup_df.agg(
            F.collect_set(self._bucket(max_buckets)), *min_max_exprs
        ).first()
        low, high = (
            F.lit(bound).cast(self.schema[column].dataType) for bound in bounds
        )
        return self._scan(folders, buckets).filter(F.col(column).between(low, high))

    def _scan(
        self, folders: Sequence[_Folder], buckets: Collection[int] | None = None
    ) -> DataFrame:
        def get_scan_paths(folder: _Folder) -> list[str]:
            # Bucket counts are powers of two, so each bucket maps to exactly one bucket in a folder with fewer buckets.
            bucket_ids = {bucket % folder.n_buckets for bucket in buckets or ()}
            if buckets is None or 2 * len(bucket_ids) > folder.n_buckets:
                return [folder.path]
            paths = (
                f"{folder.path}/_bucket={bucket_id}" for bucket_id in sorted(bucket_ids)
            )
            return [path for path in paths if storage.exists(self.spark, path)]

        reader = self.spark.read.schema(self._stored_schema)
        schema = self._stored_schema
        dfs = [
            reader.parquet(*paths).to(schema)
            for paths in map(get_scan_paths, folders)
            if paths
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_small_table(self.spark, [], schema)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        if self._large_keys:
            latest_batches_df = df.groupBy(*self.key).agg(
                F.max("_batch").alias("_batch")
            )
            return df.join(latest_batches_df, latest_batches_df.columns, "left_semi")
        batch_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_batch"))
        )
        return df.withColumn("_age", batch_rank).filter(F.col("_age") == 1).drop("_age")

    def _present(self, df: DataFrame) -> DataFrame:
        return (df.filter(~F.col("_removed")) if self.key else df).select(
            *self.schema.names
        )

    def _write(self, df: DataFrame, first_batch: int, last_batch: int) -> None:
        def write_parquet(output_df: DataFrame, path: str, *partition_by: str) -> None:
            writer = output_df.write.partitionBy(*partition_by)
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(path)

        path = f"{self._shelf(last_batch)}/{first_batch:08d}-{last_batch:08d}-{uuid.uuid4().hex}"
        with storage.draft_in(self.spark, self._shelf(last_batch)) as staging_path:
            write_parquet(df.to(self._stored_schema), staging_path, *self._partition_by)
            if (n_buckets := self._bucket_count(staging_path)) < _MIN_BUCKETS:
                storage.rename(self.spark, staging_path, path)
                return
            staged_df = storage.read_parquet(
                self.spark, staging_path, self._stored_schema
            )
            bucketed_df = staged_df.withColumn("_bucket", self._bucket(n_buckets)).hint(
                "rebalance", "_bucket"
            )
            write_parquet(
                bucketed_df.sortWithinPartitions("_bucket", self._cluster_by),
                f"{path}-{n_buckets}-buckets",
                "_bucket",
            )

    def _bucket_count(self, folder: str) -> int:
        if self._cluster_by is None:
            return 1
        target_buckets = storage.get_size_in_bytes(self.spark, folder) / int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, "8000000")
        )
        return min(_MAX_BUCKETS, 2 ** math.floor(math.log2(max(target_buckets, 1))))

    def _merge_newer_folders(self) -> None:
        """Compact from the first folder no larger than all newer ones combined, so a large base is rarely rewritten."""
        folders = self._folders()
        sizes = [
            storage.get_size_in_bytes(self.spark, folder.path) for folder in folders
        ]
        start_indices = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        folders_to_compact = folders[next(start_indices, len(folders) - 2) :]
        df = self._latest(self._scan(folders_to_compact))
        if folders_to_compact == folders:
            df = df.filter(~F.col("_removed"))
        self._write(df, folders_to_compact[0].first, folders_to_compact[-1].last)
