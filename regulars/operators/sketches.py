"""Approximate aggregations using fixed-size sketches, for logs where exact results would need a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.times import day_of, week_start
from regulars.functions.values import total
from regulars.operators.cohorts import user_activity
from regulars.operators.rule import AdoptionRule
from regulars.operators.sessions import (
    filter_visits,
    compute_visit_gaps,
    drop_null_users,
)
from regulars.sources.storage import Scratch

# Number of scan tasks whose sketches are merged together, so that no single task receives every sketch.
_TASKS_PER_SKETCH = 1000


def build_daily_user_sketches(sessions: DataFrame, precision: int = 14) -> DataFrame:
    """Return `(day, n_sessions, users)`, where `users` is a HyperLogLog sketch of that day's visitors.

    A sketch has 2^precision registers; 14 gives a standard error of 0.8% in about 8 KB.
    """
    return (
        filter_visits(sessions)
        .groupBy(day_of("ts").alias("day"))
        .agg(
            F.count("*").alias("n_sessions"),
            F.hll_sketch_agg("user_id", precision).alias("users"),
        )
    )


def estimate_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per day, week, month and overall from daily sketches, without scanning the log."""
    period_starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "month": F.trunc("day", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min("day")).alias("period_start"),
            F.sum("n_sessions").alias("n_sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
        .drop("start")
    )


def estimate_gap_quantiles(
    sessions: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rule: AdoptionRule = AdoptionRule(),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of the hours between visits per cohort, with a relative rank error of at most 1/accuracy."""
    segments = user_activity(sessions, rule).select("user_id", "segment")
    estimates = F.percentile_approx(
        "gap_hours", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        compute_visit_gaps(sessions, segments)
        .groupBy("segment")
        .agg(F.count("*").alias("n_gaps"), estimates.alias("gap_hours"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select("segment", "n_gaps", F.inline(F.arrays_zip("percentile", "gap_hours")))
        .select("segment", "percentile", "n_gaps", "gap_hours")
    )


def find_heavy_users(sessions: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find heavy hitters: all users with at least `1 / share_denominator` of sessions, and none below half that share.

    One frequent-items sketch is built per group of partitions, so only sketches are shuffled, regardless of user
    cardinality. At these sketch sizes, each group's estimation and truncation error for a user is under a quarter
    of the target share, so the threshold is set to three quarters of that share.
    """
    top_users = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(10 * share_denominator),
        F.lit(30 * share_denominator),
    )
    partial_counts, metrics = Scratch(sessions.sparkSession).store_measured(
        drop_null_users(sessions)
        .withColumn("part", F.floor(F.spark_partition_id() / _TASKS_PER_SKETCH))
        .groupBy("part")
        .agg(F.count("*").alias("n_sessions"), top_users.alias("busiest")),
        n_sessions=total("n_sessions"),
    )
    return (
        partial_counts.select(F.inline("busiest").alias("user_id", "n_sessions"))
        .groupBy("user_id")
        .agg(F.sum("n_sessions").alias("approx_sessions"))
        .withColumn("total_sessions", F.lit(metrics["n_sessions"]).cast("long"))
        .filter(
            4 * share_denominator * F.col("approx_sessions")
            >= 3 * F.col("total_sessions")
        )
    )
