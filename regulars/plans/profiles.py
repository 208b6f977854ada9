"""Jobs that profile cohorts and identify the features that distinguish them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.operators import metrics, profiles
from regulars.operators.cohorts import segmented_users
from regulars.operators.rule import AdoptionRule
from regulars.sources.storage import resolve_output_folder, publish
from regulars.sources.tables import read_history


def _load_segmented_users(
    spark: SparkSession, data_dir: str, rule: AdoptionRule
) -> DataFrame:
    return segmented_users(*read_history(spark, data_dir), rule)


def segment_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Write the percentage of users with each binary feature set, by cohort."""
    profile = profiles.segment_profile(_load_segmented_users(spark, data_dir, rule))
    return publish(profile, f"{resolve_output_folder(spark, output)}/profile")


def cohort_describe(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each feature by cohort."""
    return profiles.cohort_describe(_load_segmented_users(spark, data_dir, rule))


def feature_segment_tests(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Run a chi-square test of independence between each binary feature and the cohort."""
    return profiles.feature_segment_tests(_load_segmented_users(spark, data_dir, rule))


def feature_correlations(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Compute pairwise correlations among the features and the label, to detect redundancy and target leakage."""
    return profiles.feature_correlations(_load_segmented_users(spark, data_dir, rule))


def feature_auc(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Compute each feature's exact ROC AUC as a univariate predictor of adoption."""
    return profiles.feature_auc(_load_segmented_users(spark, data_dir, rule))


def adoption_by_feature_decile(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Compute the adoption rate by decile of visit count, session gap and tenure."""
    return profiles.compute_adoption_by_decile(
        _load_segmented_users(spark, data_dir, rule)
    )


def threshold_rule_scores(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Evaluate every minimum visit count threshold as an adoption classifier, giving a baseline for models."""
    return metrics.compute_threshold_metrics(
        _load_segmented_users(spark, data_dir, rule), "n_visits", F.col("adopted")
    )
