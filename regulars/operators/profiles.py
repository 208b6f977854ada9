"""Cohort profiling and comparison. Every function takes the output of `cohorts.segmented_users`.

Quantiles, deciles and rank statistics are exact. They are computed from counts per distinct value, so a heavily
skewed value takes only one row, and a feature's values are never collected into a single task.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.values import named, percent, safe_divide, total
from regulars.operators.features import (
    BINARY_FEATURES,
    USAGE_FEATURES,
    feature_columns,
    feature_values,
)
from regulars.operators.metrics import build_label_histogram, roc_auc
from regulars.operators.running import add_cumulative_counts
from regulars.sources.tables import create_small_table

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def get_binary_features(segmented: DataFrame) -> list[str]:
    """Return the built-in binary feature columns that are present, including one-hot encoded signup sources."""
    return [
        name
        for name in segmented.columns
        if name in BINARY_FEATURES or name.startswith("creation_source_")
    ]


def _ensure_feature_rows(
    feature_stats: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Ensure that every feature has a row, even when there are no users."""
    all_features = create_small_table(
        feature_stats.sparkSession, zip(features), "feature string"
    )
    return all_features.join(F.broadcast(feature_stats), "feature", "left")


def segment_profile(
    segmented: DataFrame, flags: Sequence[str] | None = None
) -> DataFrame:
    """Return each flag's rate per cohort as `(segment, feature, percent)`; flags default to `get_binary_features`."""
    features = flags or get_binary_features(segmented)
    percentages = segmented.groupBy("segment").agg(
        *((F.avg(named(name)) * 100).alias(name) for name in features)
    )
    return feature_values(percentages, ["segment"], features).withColumnRenamed(
        "value", "percent"
    )


def cohort_describe(segmented: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and interpolated quartiles per cohort and feature."""
    group_cols = ["segment", "feature"]
    histogram = (
        feature_values(segmented, ["segment"], feature_columns(segmented))
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("n"))
        .withColumn("mass", F.col("value") * F.col("n"))
    )
    value, n = F.col("value"), F.col("n")

    def get_value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("n_below") <= rank, value))

    def compute_quantile(q: float) -> Column:
        rank = (F.col("n_total") - 1) * q
        lower = get_value_at(F.floor(rank))
        upper = get_value_at(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    sum_of_squares = F.sum(n * (value - F.col("mass_total") / F.col("n_total")) ** 2)
    sum_of_squares = F.when(F.min(value) == F.max(value), 0.0).otherwise(sum_of_squares)
    return (
        add_cumulative_counts(histogram, group_cols, "value", ["n", "mass"])
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("n_users"),
            (F.sum("mass") / F.sum(n)).alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("std"),
            F.min(value).alias("min"),
            *(compute_quantile(q).alias(name) for name, q in QUARTILES.items()),
            F.max(value).alias("max"),
        )
    )


def feature_segment_tests(
    segmented: DataFrame, flags: Sequence[str] | None = None
) -> DataFrame:
    """Compute Pearson's chi-square test of independence and Cramer's V between cohort and each binary feature.

    For a binary feature, a cohort's two cells deviate from their expected counts by the same amount, so their terms
    sum to `(observed - n * p)^2 / (n * p * (1 - p))`, where `p` is the proportion of all users with the feature.
    """
    features = flags or get_binary_features(segmented)
    feature_window = Window.partitionBy("feature")
    counts = segmented.groupBy("segment").agg(
        F.count("*").alias("n"),
        *(F.count_if(named(name) != 0).alias(name) for name in features),
    )
    n = F.col("n")
    observed = F.col("value")
    p = F.col("share")
    test_stats = (
        feature_values(counts, ["n"], features)
        .withColumn(
            "share",
            F.sum(observed).over(feature_window) / F.sum(n).over(feature_window),
        )
        .groupBy("feature")
        .agg(
            F.sum(n).alias("n_users"),
            F.sum(safe_divide(n * (observed / n - p) ** 2, p * (1 - p))).alias(
                "chi_square"
            ),
            F.greatest(F.count_if((p > 0) & (p < 1)) - 1, F.lit(0))
            .cast("int")
            .alias("dof"),
        )
        .withColumn("cramers_v", F.sqrt(F.col("chi_square") / F.col("n_users")))
    )
    return _ensure_feature_rows(test_stats, features).fillna(0)


def feature_correlations(segmented: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and `label`; null if either variable is constant."""
    labelled = segmented.withColumn("label", F.col("adopted").cast("int"))
    variables = sorted([*feature_columns(segmented), "label"], key=str.encode)
    pairs = list(combinations(range(len(variables)), 2))
    # One row per user and pair keeps the aggregation narrow; one column per pair is too large for code generation.
    values = labelled.select(
        F.array(*(named(name).cast("double") for name in variables)).alias("values")
    )
    a, b = (
        F.col("values")[F.lit(list(indices))[F.col("pair")]] for indices in zip(*pairs)
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    correlations = (
        values.withColumn(
            "pair", F.explode(F.sequence(F.lit(0), F.lit(len(pairs) - 1)))
        )
        .select("pair", a.alias("a"), b.alias("b"))
        .groupBy("pair")
        .agg(F.when(has_variance, F.round(correlation, 9)).alias("correlation"))
    )
    pair_rows = [
        (pair_id, variables[i], variables[j]) for pair_id, (i, j) in enumerate(pairs)
    ]
    all_pairs = create_small_table(
        segmented.sparkSession,
        pair_rows,
        "pair int, feature_a string, feature_b string",
    )
    return all_pairs.join(F.broadcast(correlations), "pair", "left").drop("pair")


def _build_value_histogram(segmented: DataFrame, features: Sequence[str]) -> DataFrame:
    values = feature_values(segmented, ["adopted"], features)
    return build_label_histogram(values, ["feature"], "value", F.col("adopted"))


def feature_auc(segmented: DataFrame) -> DataFrame:
    """Compute each feature's univariate ROC AUC for adoption; values near 0 or 1 indicate label leakage."""
    features = feature_columns(segmented)
    auc_scores = (
        _build_value_histogram(segmented, features)
        .groupBy("feature")
        .agg(
            roc_auc().alias("roc_auc"),
            total("positives").alias("n_adopted"),
            total("negatives").alias("n_other"),
        )
    )
    return _ensure_feature_rows(auc_scores, features).fillna(
        0, ["n_adopted", "n_other"]
    )


def compute_adoption_by_decile(
    segmented: DataFrame, features: Sequence[str] = USAGE_FEATURES
) -> DataFrame:
    """Compute the adoption rate per feature and decile. Tied values share a decile, so some deciles may be empty."""
    n_below = F.col("positives_below") + F.col("negatives_below")
    n_total = F.col("positives_total") + F.col("negatives_total")
    decile = F.call_function("div", 10 * n_below, n_total) + 1
    return (
        _build_value_histogram(segmented, features)
        .groupBy("feature", decile.cast("int").alias("decile"))
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum(F.col("positives") + F.col("negatives")).alias("n_users"),
            F.sum("positives").alias("n_adopted"),
        )
        .withColumn("adoption_percent", percent("n_adopted", "n_users"))
    )
