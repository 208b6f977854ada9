"""Storage utilities for publishing job outputs and materializing intermediate tables.

Existing data is never overwritten. Each output is written to a staging path next to its destination and then
renamed, so partial writes are never visible. Like streaming checkpoints, this requires a file system with
atomic folder renames.
"""

import json
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class StoredFile(NamedTuple):
    name: str
    uri: str
    n_bytes: int
    modified: int


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the one that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="regulars-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return `output` if provided, otherwise a unique path under the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{shared_folder(spark)}/regulars/{uuid.uuid4().hex}"
    )


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_files(
    spark: SparkSession, folder: str, wanted: Callable[[str], bool]
) -> list[StoredFile]:
    """List the top-level files whose names satisfy `wanted`, including those Spark treats as hidden."""
    fs, hadoop_path = _locate(spark, folder)
    entries = ((status, status.getPath()) for status in fs.listStatus(hadoop_path))
    return [
        StoredFile(
            name, path.toUri().toString(), status.getLen(), status.getModificationTime()
        )
        for status, path in entries
        if wanted(name := path.getName()) and status.isFile()
    ]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder doesn't exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def compute_content_fingerprint(df: DataFrame) -> str:
    """Compute an order-independent fingerprint of all rows, including duplicates."""
    n_rows, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(F.struct("*")).cast("decimal(38, 0)"))
    ).first()
    return f"{n_rows}:{hash_sum or 0}"


def compute_file_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Fingerprint the data files under `paths` from their metadata, without opening them.

    The fingerprint changes when a file is added, removed or rewritten.
    """
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return compute_content_fingerprint(
        files.select("path", "length", "modificationTime")
    )


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


@contextmanager
def draft_in(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique hidden staging path in `folder` and delete anything left at that path on exit."""
    path = f"{folder}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def rename(spark: SparkSession, draft: str, path: str) -> None:
    fs, destination = _locate(spark, path)
    if fs.exists(destination) or not fs.rename(_locate(spark, draft)[1], destination):
        raise OSError(f"could not publish {path}; is another job writing it?")


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to `path` if the block succeeds."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists; outputs are never overwritten")
    with draft_in(spark, posixpath.dirname(path) or ".") as staging_path:
        yield staging_path
        rename(spark, staging_path, path)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, restoring partition columns to their schema order. The table may have no files."""
    return spark.read.schema(schema).parquet(path).to(schema.toNullable())


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Atomically write a new Parquet table and return a DataFrame that reads from it.

    With `order_by`, each partition's rows are sorted across its files, in file name order.
    """
    spark = df.sparkSession
    with staged(spark, path) as staging_path, Scratch(spark) as scratch:
        # A global sort samples its input first, so materialize the input to avoid computing it twice.
        output_df = (
            scratch.store(df).orderBy(*partition_by, *order_by) if order_by else df
        )
        output_df.write.partitionBy(*partition_by).parquet(staging_path)
    return read_parquet(spark, path, df.schema)


def publish_if_absent(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    schema: StructType | None = None,
    **layout,
) -> DataFrame:
    """Return the table at `path`, building and publishing it with the given layout if it doesn't exist.

    Pass `schema` for a partitioned table that may be empty, since there would be no files to infer it from.
    """
    if not exists(spark, path):
        return publish(build(), path, **layout)
    return read_parquet(spark, path, schema) if schema else spark.read.parquet(path)


def register_run_settings(spark: SparkSession, folder: str, settings: Mapping) -> None:
    """Save a run's settings in its folder. Raise `ValueError` if the run is resumed with different settings."""
    path = f"{folder}/_settings.json"
    settings_json = json.dumps(settings, indent=2, sort_keys=True)
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        with staged(spark, path) as staging_path:
            stream = fs.create(_locate(spark, staging_path)[1], False)
            stream.write(settings_json.encode())
            stream.close()
        return
    stream = fs.open(hadoop_path)
    saved = json.loads(bytes(stream.readAllBytes()))
    requested = json.loads(settings_json)
    stream.close()
    changed_keys = sorted(
        key for key in saved | requested if saved.get(key) != requested.get(key)
    )
    if changed_keys:
        raise ValueError(
            f"{folder} holds a run with another {', '.join(changed_keys)}; use a new folder"
        )


class Scratch:
    """Temporary storage for intermediate tables, in a unique subfolder of the shared folder.

    Writing a table truncates its lineage, protects it from executor loss and gives the optimizer its actual size.
    When used as a context manager, the folder is deleted on exit, so returned DataFrames must not depend on it.
    Otherwise the folder is kept until the enclosing `scratch_scope`, if any, exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = (
            f"{scope}/{uuid.uuid4().hex}"
            if (scope := _SCRATCH_SCOPE.get())
            else resolve_output_folder(spark)
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        fs, hadoop_path = _locate(self._spark, self.folder)
        fs.delete(hadoop_path, True)

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        return read_parquet(self._spark, path, df.schema)

    def store_measured(
        self, df: DataFrame, partition_by: Sequence[str] = (), **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize a DataFrame and return it with a dict of the requested aggregate metrics.

        An `Observation` would avoid the second job, but once a Spark 4.1 session has used one, MLlib models
        newly fitted in that session can no longer be serialized for tasks.
        """
        stored_df = self.store(df, partition_by)
        return stored_df, dict(
            zip(aggregates, stored_df.agg(*aggregates.values()).collect()[0])
        )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all intermediate tables materialized within the block."""
    with Scratch(spark) as scratch:
        token = _SCRATCH_SCOPE.set(scratch.folder)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in a `scratch_scope`. The returned DataFrame must read only from the job's outputs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    Use this when a returned result depends on the data, which is kept until the enclosing `scratch_scope` exits.
    """
    return Scratch(df.sparkSession).store(df, partition_by)
