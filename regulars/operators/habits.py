"""Usage habit metrics implemented as `per_user` callbacks: 24-hour visit periods and daily streaks."""

import math
import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.times import day_of
from regulars.operators.per_user import SlicedAggregator, map_sessions, reduce_sessions
from regulars.operators.sessions import filter_visits

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Arrays = dict[str, np.ndarray]

# A slice's summary spans one period, so the merge step reads only about 1/64 of a heavy user's timestamps.
_PERIODS_PER_SLICE = 64


class _SliceEntryPoints(NamedTuple):
    """A slice's leading visits, which may belong to an earlier period, and the result for each start offset."""

    times: np.ndarray
    sessions_so_far: np.ndarray
    n_periods: np.ndarray
    last_start: np.ndarray


@dataclass
class _SlicePeriods:
    """The row offset and number of a slice's first period, plus the overflow of its last period into later slices."""

    first_row: int
    first_number: int
    late_sessions: int = 0
    late_end: np.datetime64 | None = None


@dataclass(frozen=True)
class _VisitPeriodMerger:
    """Build visit periods across time slices.

    Each period's start depends on the previous one, so `summarize` evaluates every possible start offset in a
    slice and `merge` resolves the actual offsets in slice order.
    """

    length: np.timedelta64

    def summarize(self, visits: Arrays) -> _SliceEntryPoints:
        times = visits["ts"]
        next_start = np.append(times.searchsorted(times + self.length), len(times))
        n_leading = next_start[0]
        starts, (n_periods, last_idx) = np.arange(n_leading + 1), np.zeros(
            (2, n_leading + 1), int
        )
        while starts[0] < len(times):
            in_bounds = starts < len(times)
            starts, n_periods, last_idx = (
                next_start[starts],
                n_periods + in_bounds,
                np.where(in_bounds, starts, last_idx),
            )
        return _SliceEntryPoints(
            times[:n_leading],
            visits["n_sessions"][:n_leading].cumsum(),
            n_periods,
            times[last_idx],
        )

    def merge(self, summaries: list[_SliceEntryPoints]) -> list[_SlicePeriods]:
        states = []
        period_no = 1
        open_state = None
        period_end = summaries[0].times[0]
        for summary in summaries:
            if offset := summary.times.searchsorted(period_end):
                open_state.late_sessions += summary.sessions_so_far[offset - 1]
                open_state.late_end = summary.times[offset - 1]
            states.append(_SlicePeriods(offset, period_no))
            if n_periods := summary.n_periods[offset]:
                period_no = period_no + n_periods
                open_state = states[-1]
                period_end = summary.last_start[offset] + self.length
        return states

    def finish(self, visits: Arrays, state: _SlicePeriods) -> Arrays | None:
        times, bounds = visits["ts"], [state.first_row]
        next_start = times.searchsorted(times + self.length)
        while bounds[-1] < len(times):
            bounds.append(next_start[bounds[-1]])
        if not (starts := bounds[:-1]):
            return None
        ends = times[next_start[starts] - 1]
        n_sessions = np.add.reduceat(visits["n_sessions"], starts)
        if state.late_sessions:
            ends[-1], n_sessions[-1] = (
                state.late_end,
                n_sessions[-1] + state.late_sessions,
            )
        period_numbers = np.arange(
            state.first_number, state.first_number + len(starts), dtype=np.int32
        )
        return {
            "period_no": period_numbers,
            "start_ts": times[starts],
            "end_ts": ends,
            "n_sessions": n_sessions,
        }


def build_visit_periods(
    sessions: DataFrame, hours: int = 24, slice_days: int | None = None
) -> DataFrame:
    """Group each user's visits into periods; the first visit `hours` or more after a period's start begins the next.

    This recurrence can't be expressed as a window function. `slice_days` only affects how the work is partitioned.
    """
    if hours < 1:
        raise ValueError("a period lasts at least one hour")
    merger = _VisitPeriodMerger(np.timedelta64(hours, "h"))
    days = slice_days or math.ceil(_PERIODS_PER_SLICE * hours / 24)
    return map_sessions(
        filter_visits(sessions),
        SlicedAggregator(days, merger.summarize, merger.merge, merger.finish),
        "period_no int, start_ts timestamp_ntz, end_ts timestamp_ntz, n_sessions long",
        condense=lambda visits: visits.groupBy("user_id", "ts").agg(
            F.count("*").alias("n_sessions")
        ),
        as_arrays=True,
    )


def _compute_longest_streak(sessions: Arrays) -> int:
    days = np.unique(sessions["ts"][sessions["is_visit"]].astype("datetime64[D]"))
    # Gaps and islands: a date minus its index is constant within a run of consecutive dates.
    streak_ids = days.astype(np.int64) - np.arange(len(days))
    return int(np.bincount(streak_ids - streak_ids[0]).max()) if len(days) else 0


def compute_longest_streaks(sessions: DataFrame) -> DataFrame:
    """Compute the longest streak of consecutive visit days for each user in the log, or 0 if they have no visits."""

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "user_id", day_of("ts").cast("timestamp_ntz").alias("ts")
        ).agg(F.bool_or("is_visit").alias("is_visit"))

    is_visit = F.coalesce(F.col("visited") > 0, F.lit(False))
    visit_flags = sessions.select("user_id", "ts", is_visit.alias("is_visit"))
    return reduce_sessions(
        visit_flags,
        _compute_longest_streak,
        "longest_streak",
        "int",
        condense=aggregate_by_day,
        as_arrays=True,
    )
