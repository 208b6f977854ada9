"""Model-agnostic training inputs and reports on logged tuning runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.models import training
from regulars.operators import trials
from regulars.operators.cohorts import segmented_users
from regulars.operators.features import USAGE_FEATURES
from regulars.operators.rule import ADOPTED, SPORADIC, AdoptionRule
from regulars.operators.sessions import drop_null_users
from regulars.session import get_shuffle_partitions
from regulars.sources.batch_table import BatchTable
from regulars.sources.storage import resolve_output_folder, publish
from regulars.sources.tables import read_history, read_table


def training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cohorts: Sequence[str] = (ADOPTED, SPORADIC),
    drop_features: Sequence[str] = USAGE_FEATURES,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Write IDs, labels and features for the selected cohorts, sorted by user and excluding `drop_features`."""
    training_df = training.build_training_table(
        segmented_users(*read_history(spark, data_dir), rule), cohorts, drop_features
    )
    return publish(
        training_df,
        f"{resolve_output_folder(spark, output)}/training_set",
        order_by=["user_id"],
    )


def class_weights(
    spark: SparkSession, data_dir: str, *, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Weight each training user to balance the adopted and non-adopted classes."""
    return training.class_weights(
        training.build_training_table(
            segmented_users(*read_history(spark, data_dir), rule)
        )
    )


def group_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5, seed: int = 0
) -> DataFrame:
    """Split the session log into folds grouped by user, so no user appears in both the train and test sets."""
    return training.assign_folds(
        drop_null_users(read_table(spark, data_dir, "engagement")), n_folds, seed
    )


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each logged candidate's fold scores into a weighted mean and a standard deviation."""
    return trials.summarize_folds(read_table(spark, data_dir, "search_trials")).drop(
        "params"
    )


def search_report(
    spark: SparkSession, data_dir: str, output: str | None = None, *, top: int = 5
) -> DataFrame:
    """Write each logged run's top candidates, partitioned by `run_id`, and return all stored reports.

    Reports for runs in the log are overwritten; reports for other runs are unchanged.
    """
    trials_df = read_table(spark, data_dir, "search_trials")
    top_candidates_df = trials.select_top_candidates(trials_df, top)
    path = f"{resolve_output_folder(spark, output)}/reports"
    reports = BatchTable(
        spark, path, top_candidates_df.schema, key=["run_id"], partition_by=["run_id"]
    )
    stale_reports_df = reports.lookup(trials_df.select("run_id").distinct())
    # There are many tiny reports. Repartition so they aren't coalesced into one task that creates every folder.
    reports.commit(
        top_candidates_df.repartition(
            get_shuffle_partitions(spark), F.xxhash64("run_id")
        ),
        remove=stale_reports_df,
    )
    return reports.read()
