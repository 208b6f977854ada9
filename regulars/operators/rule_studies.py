"""Sensitivity of the cohorts to the adoption rule variant, its parameters and the scoring date."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.values import percent
from regulars.operators.rule import LOW, NO_SEGMENT, SEGMENTS, AdoptionRule, user_days
from regulars.operators.sessions import latest_log_date
from regulars.operators.snapshots import compute_monthly_cumulative_totals


def compute_segments_by_rule(
    sessions: DataFrame, rules: Mapping[str, AdoptionRule]
) -> DataFrame:
    """Segment each user in the log, with one column per rule. All rules share the same two shuffles."""
    return (
        user_days(sessions)
        .withColumns({name: rule.burst_size() for name, rule in rules.items()})
        .groupBy("user_id")
        .agg(
            *(
                rule.segment(F.sum(rule.visits()), F.max(name)).alias(name)
                for name, rule in rules.items()
            )
        )
    )


def compare_business_day_segments(
    sessions: DataFrame, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Segment each user in the log with `max_days` measured in calendar days and in business days."""
    return compute_segments_by_rule(
        sessions,
        {
            "calendar_segment": replace(rule, business_days=False),
            "business_segment": replace(rule, business_days=True),
        },
    )


def compute_rule_disagreement(
    users: DataFrame, sessions: DataFrame, min_visits: int = 3, max_days: int = 7
) -> DataFrame:
    """Cross-tabulate users by their segments under the coded and documented rules."""
    rules = {
        "coded_segment": AdoptionRule(min_visits, max_days),
        "documented_segment": AdoptionRule.documented(min_visits, max_days),
    }
    return (
        compute_segments_by_rule(sessions, rules)
        .join(users.select("user_id"), "user_id", "full")
        .fillna({"coded_segment": NO_SEGMENT, "documented_segment": LOW})
        .groupBy(*rules)
        .agg(F.count("*").alias("n_users"))
        .withColumn(
            "percent",
            percent(
                "n_users", F.sum("n_users").over(Window.partitionBy("coded_segment"))
            ),
        )
    )


def sweep_rule_parameters(
    sessions: DataFrame,
    min_visits: Sequence[int] = (2, 3, 4, 5),
    max_days: Sequence[int] = (3, 7, 14, 30),
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Compute cohort sizes for every parameter combination in a single pass over the log.

    A user's largest burst depends only on `max_days`, so it is reused for every `min_visits` value.
    """
    burst_cols = {
        f"burst_{days}": replace(rule, max_days=days).burst_size() for days in max_days
    }
    user_stats = (
        user_days(sessions)
        .withColumns(burst_cols)
        .groupBy("user_id")
        .agg(
            F.sum(rule.visits()).alias("visits"),
            *(F.max(name).alias(name) for name in burst_cols),
        )
    )

    def count_by_segment(visits: int, days: int) -> Column:
        segment = replace(rule, min_visits=visits).segment(
            F.col("visits"), F.col(f"burst_{days}")
        )
        return F.struct(
            F.lit(visits).alias("min_visits"),
            F.lit(days).alias("max_days"),
            *(F.count_if(segment == name).alias(f"n_{name}") for name in SEGMENTS),
        )

    grid = F.array(
        *(
            count_by_segment(visits, days)
            for visits, days in product(min_visits, max_days)
        )
    )
    return user_stats.agg(grid.alias("grid")).select(F.inline("grid"))


def segment_transitions(
    sessions: DataFrame, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Count monthly transitions between segments, including users whose segment is unchanged.

    Only a user's active months are scored. Inactive months are forward-filled after users have been
    aggregated into counts, which avoids creating a row per user and calendar month.
    """
    user_window = Window.partitionBy("user_id").orderBy("month")
    intervals = (
        compute_monthly_cumulative_totals(sessions, rule)
        .select(
            F.col("month").alias("active_month"),
            F.add_months(F.lead("month").over(user_window), -1).alias("last_month"),
            F.lag("segment", 1, NO_SEGMENT).over(user_window).alias("segment_before"),
            "segment",
        )
        .groupBy("active_month", "last_month", "segment_before", "segment")
        .count()
        .withColumn(
            "last_month",
            F.coalesce("last_month", F.trunc(latest_log_date(sessions), "month")),
        )
    )
    n_inactive_months = F.months_between("last_month", "active_month").cast("int")
    is_active_month = F.col("months_on") == 0
    return (
        intervals.withColumn(
            "months_on", F.explode(F.sequence(F.lit(0), n_inactive_months))
        )
        .groupBy(
            F.add_months("active_month", "months_on").alias("month"),
            F.when(is_active_month, F.col("segment_before"))
            .otherwise(F.col("segment"))
            .alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .agg(F.sum("count").alias("n_users"))
    )
