"""Running aggregates over groups that are too large for a single window partition.

Each group is split into consecutive slices. Each slice is windowed independently, then merged with the aggregate
of all preceding slices, which is computed from only one row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from regulars.operators.skew import HotKeys, repeat_rows
from regulars.sources.storage import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An input column, its aggregate function, and a null-safe function for merging partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        return self.merge(self.aggregate(self.value).over(window), F.lit(None))


def running_sum(value: Column | str) -> RunningAggregate:
    zero = F.lit(0)
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, zero) + F.coalesce(right, zero),
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def add_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    slices: Column | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row; sums start at 0.

    Without `slices`, each group is one window partition. `slices` must be non-decreasing in `order_by` order, and
    neither it nor `by` may be null. `totals` maps extra output columns to the names of aggregates to compute over
    the whole group.
    """
    totals = totals or {}
    if slices is None:
        group_window = Window.partitionBy(*by)
        preceding_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return df.withColumns(
            {name: agg.over(preceding_window) for name, agg in aggregates.items()}
            | {
                name: aggregates[source].over(group_window)
                for name, source in totals.items()
            }
        )

    # A nullable slice key would add a null filter to one side of the join, preventing reuse of the shared input.
    sliced_df = df.withColumn("_slice", F.coalesce(slices, F.lit(0)))
    slice_key = [*by, "_slice"]
    slice_totals = sliced_df.groupBy(*slice_key).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    prefix_df = add_running_aggregates(
        slice_totals,
        by,
        ["_slice"],
        {
            f"_carried_{name}": replace(agg, value=name)
            for name, agg in aggregates.items()
        },
        totals={name: f"_carried_{source}" for name, source in totals.items()},
    )
    windowed_df = add_running_aggregates(
        sliced_df.join(prefix_df.drop(*aggregates), slice_key),
        slice_key,
        order_by,
        aggregates,
    )
    merged_cols = [
        agg.merge(F.col(f"_carried_{name}"), F.col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    return windowed_df.select(*df.columns, *merged_cols, *totals)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], slices: Column, hot_keys: HotKeys
) -> DataFrame:
    """Add `seq`, the 1-based row number within `hot_keys.columns`, and `previous`, the prior row's `order_by[0]`."""
    by = list(hot_keys.columns)
    window = Window.partitionBy(*by).orderBy(*order_by)
    window_cols = {
        "seq": F.row_number().over(window).cast("long"),
        "previous": F.lag(order_by[0]).over(window),
    }
    return hot_keys.route(
        df,
        ordinary=lambda ordinary_df: ordinary_df.withColumns(window_cols),
        hot=lambda hot_df: add_row_numbers_by_slice(hot_df, by, order_by, slices),
    )


def add_row_numbers_by_slice(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], slices: Column
) -> DataFrame:
    """Like `add_row_numbers`, for large groups. Duplicate rows are counted first, since slicing can't split them."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    aggregates = {"seq": running_sum("_copies"), "previous": running_max(order_by[0])}
    return repeat_rows(
        add_running_aggregates(row_counts, by, order_by, aggregates, slices),
        "_copies",
        "_copy",
    ).select(
        *df.columns,
        (F.col("seq") + F.col("_copy")).alias("seq"),
        F.when(F.col("_copy") == 1, F.col("previous"))
        .otherwise(F.col(order_by[0]))
        .alias("previous"),
    )


def add_cumulative_counts(
    histogram: DataFrame, by: Sequence[str], value_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add `<count_col>_below` and `<count_col>_total` to a histogram with one row per group and numeric value.

    Slices are log-scale buckets about 0.1% wide. This requires no sampling and yields fewer than 100,000
    slices over the full bigint range. The histogram is read twice, so it is materialized first.
    """
    log_bucket = F.floor(F.log1p(F.abs(F.col(value_col).cast("double"))) * 1000)
    return add_running_aggregates(
        materialize(histogram),
        by,
        [value_col],
        {f"{count_col}_below": running_sum(count_col) for count_col in count_cols},
        slices=F.signum(value_col).cast("long") * log_bucket,
        totals={f"{count_col}_total": f"{count_col}_below" for count_col in count_cols},
    )
