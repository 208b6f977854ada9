"""Apply custom pandas logic to each user's sessions in time order.

The logic takes one of two forms. A plain function receives a user's full history, which must fit in a task's
memory. A `SlicedAggregator` summarizes time slices and merges the summaries, so a hot user's slices can run
in parallel tasks. In both cases, skew handling never changes the input that the logic receives.
"""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from regulars.functions.times import day_of
from regulars.operators.sessions import drop_null_users
from regulars.operators.skew import HotKeys, Transform

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLICE_SUMMARY_SCHEMA = "user_id long, _slice long, note binary"

Table = pd.DataFrame | Mapping[str, Sequence] | None


@dataclass(frozen=True)
class SlicedAggregator:
    """Aggregates a user's history in slices of `days` days, aligned to the Unix epoch; empty slices are skipped.

    summarize: `a slice's sessions -> summary`.
    merge: `the summaries in time order -> the user's output`, or one state per slice if `finish` is set.
    finish: `(a slice's sessions, its state) -> that slice's output`.

    Summaries and states must be picklable.
    """

    days: int
    summarize: Callable[[Table], Any]
    merge: Callable[[list], Any]
    finish: Callable[[Table, Any], Table] | None = None

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError("a slice lasts at least one day")

    def run(self, slices: Sequence[Table]) -> list[Table]:
        """Run the summarize, merge and optional finish phases for one user."""
        merged = self.merge([self.summarize(sessions) for sessions in slices])
        if self.finish is None:
            return [merged]
        return [
            self.finish(sessions, state)
            for sessions, state in zip(slices, merged, strict=True)
        ]


def _concat_outputs(
    outputs: Iterable[tuple[int, Table]], columns: Sequence[str]
) -> pd.DataFrame:
    """Combine small per-user outputs into one DataFrame. Concatenating arrays is much faster than `pd.concat`."""
    non_empty = [
        (user_id, table)
        for user_id, table in outputs
        if table is not None and len(table[columns[0]])
    ]
    if not non_empty:
        return pd.DataFrame(columns=["user_id", *columns], dtype=object)
    user_ids = np.repeat(
        [user_id for user_id, _ in non_empty],
        [len(table[columns[0]]) for _, table in non_empty],
    )

    def concat_column(name: str) -> np.ndarray | pd.Series:
        chunks = [table[name] for _, table in non_empty]
        dtype, *other_dtypes = {getattr(chunk, "dtype", None) for chunk in chunks}
        if isinstance(dtype, np.dtype) and not other_dtypes:
            return np.concatenate(chunks)
        return pd.Series([value for chunk in chunks for value in chunk], dtype=object)

    return pd.DataFrame(
        {"user_id": user_ids} | {name: concat_column(name) for name in columns}
    )


def _rebatch_by_user(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by user so that no user's rows are split across batches."""
    buffer = []
    for batch in filter(len, batches):
        last_user_start = batch["user_id"].searchsorted(batch["user_id"].iloc[-1])
        if last_user_start > 0:
            yield pd.concat([*buffer, batch.iloc[:last_user_start]], ignore_index=True)
            buffer = []
        buffer.append(batch.iloc[last_user_start:])
    if buffer:
        yield pd.concat(buffer, ignore_index=True)


@dataclass(frozen=True)
class _ExecutorTasks:
    """Executor-side implementation of `map_sessions`."""

    logic: SlicedAggregator | Callable[[Table], Table]
    names: Sequence[str]
    as_arrays: bool

    def run_partition(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = (
            self._run_slices
            if isinstance(self.logic, SlicedAggregator)
            else self._run_histories
        )
        for sessions in _rebatch_by_user(batches):
            yield _concat_outputs(
                run(
                    sessions,
                    *np.unique(sessions["user_id"].to_numpy(), return_index=True)
                ),
                self.names,
            )

    def _run_histories(
        self, sessions: pd.DataFrame, user_ids: np.ndarray, user_offsets: np.ndarray
    ) -> Iterator[tuple]:
        return zip(user_ids, map(self.logic, self._cut(sessions, user_offsets)))

    def _run_slices(
        self, sessions: pd.DataFrame, user_ids: np.ndarray, user_offsets: np.ndarray
    ) -> Iterator[tuple]:
        slice_offsets = np.union1d(
            user_offsets, np.flatnonzero(np.diff(sessions.pop("_slice"))) + 1
        )
        slices = list(self._cut(sessions, slice_offsets))
        for user_id, (start, end) in zip(
            user_ids, pairwise([*slice_offsets.searchsorted(user_offsets), len(slices)])
        ):
            yield from (
                (user_id, output) for output in self.logic.run(slices[start:end])
            )

    def summarize(self, key: tuple[int, int], sessions: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [(*key, cloudpickle.dumps(self.logic.summarize(self._in_order(sessions))))]
        )

    def merge(self, key: tuple[int], summaries: pd.DataFrame) -> pd.DataFrame:
        summaries = summaries.sort_values("_slice")
        merged = self.logic.merge(
            [pickle.loads(summary) for summary in summaries["note"]]
        )
        if self.logic.finish is None:
            return _concat_outputs([(key[0], merged)], self.names)
        return summaries.assign(note=[cloudpickle.dumps(state) for state in merged])

    def finish(
        self, key: tuple[int, int], sessions: pd.DataFrame, state: pd.DataFrame
    ) -> pd.DataFrame:
        output = self.logic.finish(
            self._in_order(sessions), pickle.loads(state["note"].iloc[0])
        )
        return _concat_outputs([(key[0], output)], self.names)

    def _in_order(self, slice_pdf: pd.DataFrame) -> Table:
        return next(
            self._cut(
                slice_pdf.drop(columns="_slice").sort_values("ts", ignore_index=True),
                [0],
            )
        )

    def _cut(self, sessions: pd.DataFrame, offsets: Sequence[int]) -> Iterator[Table]:
        """Split the sessions at the start offsets into DataFrames, or into dicts of arrays if `as_arrays` is set."""
        bounds = pairwise([*offsets, len(sessions)])
        if not self.as_arrays:
            return (sessions.iloc[start:end] for start, end in bounds)
        arrays = {name: column.to_numpy() for name, column in sessions.items()}
        return (
            {name: values[start:end] for name, values in arrays.items()}
            for start, end in bounds
        )


def _map_sessions_by_slice(
    sessions: DataFrame, tasks: _ExecutorTasks, output_schema: StructType
) -> DataFrame:
    """Process each slice in a separate UDF call. Only a user's summaries need to be shuffled to a single task."""
    slices = sessions.groupBy("user_id", "_slice")
    summaries = slices.applyInPandas(
        lambda key, pdf: tasks.summarize(key, pdf), _SLICE_SUMMARY_SCHEMA
    ).groupBy("user_id")
    merged = summaries.applyInPandas(
        lambda key, pdf: tasks.merge(key, pdf),
        _SLICE_SUMMARY_SCHEMA if tasks.logic.finish else output_schema,
    )
    if tasks.logic.finish is None:
        return merged
    cogrouped = slices.cogroup(merged.groupBy("user_id", "_slice"))
    return cogrouped.applyInPandas(
        lambda key, pdf, state: tasks.finish(key, pdf, state), output_schema
    )


def map_sessions(
    sessions: DataFrame,
    logic: SlicedAggregator | Callable[[Table], Table],
    schema: StructType | str,
    condense: Transform | None = None,
    as_arrays: bool = False,
) -> DataFrame:
    """Apply table-to-table logic to each user's sessions, sorted by `ts`, and add `user_id` to the output.

    `logic` returns a pandas DataFrame or a mapping of columns matching `schema`. `condense` pre-aggregates
    all sessions in Spark, e.g. to one row per user and day, which bounds a history's size by the number of days.
    With `as_arrays`, `logic` receives a dict of NumPy arrays, which has far less per-user overhead than a DataFrame.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    output_schema = StructType([StructField("user_id", LongType()), *schema])
    tasks = _ExecutorTasks(logic, schema.names, as_arrays)

    def map_by_user(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition("user_id").sortWithinPartitions("user_id", "ts")
        return sorted_df.mapInPandas(
            lambda batches: tasks.run_partition(batches), output_schema
        )

    valid_sessions = drop_null_users(sessions)
    input_df = condense(valid_sessions) if condense else valid_sessions
    if not isinstance(logic, SlicedAggregator):
        return map_by_user(input_df)
    sliced_df = input_df.withColumn(
        "_slice", F.floor(F.unix_date(day_of("ts")) / logic.days)
    )
    hot_keys = HotKeys.find(valid_sessions, "user_id")
    return hot_keys.route(
        sliced_df,
        ordinary=map_by_user,
        hot=lambda df: _map_sessions_by_slice(df, tasks, output_schema),
    )


def reduce_sessions(
    sessions: DataFrame,
    logic: SlicedAggregator | Callable[[Table], Any],
    output_col: str,
    result_type: DataType | str,
    **options
) -> DataFrame:
    """Reduce each user's sessions to a single value, returning `(user_id, <output_col>)`; see `map_sessions`.

    A `SlicedAggregator` must not set `finish` here, since its `merge` returns the value.
    """

    def wrap_as_row(func: Callable[[Any], Any]) -> Callable[[Any], Table]:
        return lambda data: {output_col: [func(data)]}

    table_logic = (
        replace(logic, merge=wrap_as_row(logic.merge))
        if isinstance(logic, SlicedAggregator)
        else wrap_as_row(logic)
    )
    result_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    return map_sessions(
        sessions, table_logic, StructType().add(output_col, result_type), **options
    )
