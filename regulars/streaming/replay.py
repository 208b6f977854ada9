"""Replay stored tables through incremental and streaming jobs, for an initial load or a backfill after an outage."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.sources import storage
from regulars.streaming.job import StreamJob


def _compute_batch_boundaries(df: DataFrame, n_batches: int) -> dict:
    """Return the row count and the batch boundaries on the first column.

    Boundaries are cast to strings to avoid time zone conversion.
    """
    split_col, data_type = df.dtypes[0]
    low, high = F.min(split_col), F.max(split_col)
    boundary_exprs = (
        low + F.try_subtract(high, low) * (i / n_batches) for i in range(1, n_batches)
    )
    n_rows, *boundaries = df.agg(
        F.count("*"), *(expr.cast(data_type).cast("string") for expr in boundary_exprs)
    ).collect()[0]
    return {"n_rows": n_rows, "cuts": boundaries}


def _cut(df: DataFrame, boundaries: Sequence[str | None]) -> list[DataFrame]:
    split_col, data_type = df.dtypes[0]
    above_boundary = [
        (F.col(split_col) > F.lit(boundary).cast(data_type)).eqNullSafe(True)
        for boundary in boundaries
    ]
    return [
        df.filter(start & ~end)
        for start, end in pairwise([F.lit(True), *above_boundary, F.lit(False)])
    ]


def split_into_batches(df: DataFrame, n_batches: int = 2) -> list[DataFrame]:
    """Split all rows into batches by ascending, equal-width ranges of the first column (an ID or a timestamp)."""
    return _cut(df, _compute_batch_boundaries(df, n_batches)["cuts"])


def replay(job: StreamJob, *tables: DataFrame, n_batches: int = 2) -> DataFrame:
    """Publish one table per input in batches, running the job from its checkpoint after each batch.

    An interrupted replay resumes where it stopped, provided that the tables haven't grown in the meantime.
    """
    input_dirs = [f"{job.folder}/inbox-{i}" for i in range(len(tables))]
    batches = []
    for input_dir, df in zip(input_dirs, tables):
        split_metadata = _compute_batch_boundaries(df, n_batches)
        storage.register_run_settings(job.spark, input_dir, split_metadata)
        batches.append(_cut(df, split_metadata["cuts"]))
    for batch_index, batch_dfs in enumerate(zip(*batches)):
        for input_dir, batch_df in zip(input_dirs, batch_dfs):
            if not storage.exists(
                job.spark, path := f"{input_dir}/delivery-{batch_index}"
            ):
                storage.publish(batch_df, path)
        job.catch_up(*input_dirs)
    return job.read()
