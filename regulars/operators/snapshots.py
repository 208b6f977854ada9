"""Point-in-time feature snapshots and feature drift."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    seconds_to_units,
    seconds_between,
)
from regulars.operators.features import USAGE_FEATURES, feature_columns, feature_values
from regulars.operators.rule import ADOPTED, AdoptionRule, user_days
from regulars.operators.running import add_cumulative_counts
from regulars.operators.sessions import latest_log_date, mean_gap_hours, merged_totals

SNAPSHOT_FEATURES = ("n_visits", "mean_gap", "silence", "usage_tenure")
WEEK = timedelta(hours=168)


def compute_monthly_cumulative_totals(
    sessions: DataFrame, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Compute cumulative session totals and the resulting `segment` for each user and `month` with a session."""
    cumulative_window = Window.partitionBy("user_id").orderBy("month")
    return (
        user_days(sessions)
        .withColumns({"burst_size": rule.burst_size(), "visits": rule.visits()})
        .groupBy("user_id", F.trunc("day", "month").alias("month"))
        .agg(
            *merged_totals(),
            F.sum("visits").alias("visits"),
            F.max("burst_size").alias("burst_size")
        )
        .select(
            "user_id",
            "month",
            F.sum("n_sessions").over(cumulative_window).alias("n_sessions"),
            F.sum("n_visits").over(cumulative_window).alias("n_visits"),
            F.min("first_ts").over(cumulative_window).alias("first_ts"),
            "last_ts",
            rule.segment(
                F.sum("visits").over(cumulative_window),
                F.max("burst_size").over(cumulative_window),
            ).alias("segment"),
        )
    )


def build_feature_snapshots(
    users: DataFrame,
    sessions: DataFrame,
    gap_unit: timedelta = WEEK,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Build each account's usage features from the sessions before the start of each month (`as_of`).

    Snapshots cover every month after the account's first active month, through the last month in the log.
    `mean_gap` and `silence` (time since the latest session) are expressed in `gap_unit`. Only `label` uses future
    data: it indicates whether the user is adopted once that month's sessions are included.
    """
    user_window = Window.partitionBy("user_id").orderBy("month")
    monthly_totals = compute_monthly_cumulative_totals(sessions, rule).withColumns(
        {
            "next_month": F.lead("month").over(user_window),
            "next_segment": F.lead("segment").over(user_window),
        }
    )
    n_months = F.months_between(
        F.coalesce("next_month", F.trunc(latest_log_date(sessions), "month")), "month"
    ).cast("int")
    tenure_seconds = epoch_seconds("last_ts") - F.zeroifnull(
        epoch_seconds("creation_time")
    )
    month_end_segment = F.when(
        F.col("as_of") == F.col("next_month"), F.col("next_segment")
    ).otherwise(F.col("segment"))
    return (
        monthly_totals.join(users.select("user_id", "creation_time"), "user_id")
        .withColumn(
            "usage_tenure", F.floor(tenure_seconds / SECONDS_PER_DAY).cast("long")
        )
        .withColumn(
            "mean_gap",
            F.when(
                F.col("n_visits") > 1,
                seconds_to_units(mean_gap_hours() * SECONDS_PER_HOUR, gap_unit),
            ),
        )
        .withColumn("months_on", F.explode(F.sequence(F.lit(0), n_months)))
        .filter(F.col("months_on") > 0)
        .withColumn("as_of", F.add_months("month", "months_on"))
        .select(
            "user_id",
            "as_of",
            "n_visits",
            "mean_gap",
            seconds_to_units(
                seconds_between("last_ts", F.col("as_of").cast("timestamp_ntz")),
                gap_unit,
            ).alias("silence"),
            "usage_tenure",
            "segment",
            (month_end_segment == ADOPTED).cast("int").alias("label"),
        )
    )


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Count baseline and current accounts per feature and bin, with each feature's population stability index (PSI).

    Usage features are binned by the baseline's exact quantiles, numbered from 1; other features use bins 0 and 1.
    Counts are smoothed by adding 0.5, so that `psi` stays finite when a bin is empty in one of the tables.
    """
    count_cols = ("n_baseline", "n_current")
    combined = baseline.withColumn("side", F.lit(count_cols[0])).unionByName(
        current.withColumn("side", F.lit(count_cols[1]))
    )
    histogram = (
        feature_values(combined, ["side"], feature_columns(baseline))
        .groupBy("feature", "value")
        .agg(*(F.count_if(F.col("side") == name).alias(name) for name in count_cols))
    )
    quantile = F.call_function(
        "div",
        n_bins * F.col("n_baseline_below"),
        F.greatest("n_baseline_total", F.lit(1)),
    )
    quantile_bin = F.when(
        F.col("feature").isin(*USAGE_FEATURES), F.least(quantile + 1, F.lit(n_bins))
    )
    feature_window = Window.partitionBy("feature")
    baseline_share, current_share = (
        (F.col(name) + 0.5) / F.sum(F.col(name) + 0.5).over(feature_window)
        for name in count_cols
    )
    return (
        add_cumulative_counts(histogram, ["feature"], "value", ["n_baseline"])
        .groupBy(
            "feature",
            quantile_bin.otherwise((F.col("value") != 0).cast("int"))
            .cast("int")
            .alias("bin"),
        )
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn(
            "psi",
            (current_share - baseline_share) * F.log(current_share / baseline_share),
        )
        .withColumn("psi", F.sum("psi").over(feature_window))
    )
