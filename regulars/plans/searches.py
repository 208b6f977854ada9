"""Hyperparameter tuning jobs for the adoption model, including feature ablation and cohort subset experiments.

Most jobs evaluate five candidates by default, which is enough to see what predicts adoption. For the best
model, pass `search=RandomSearch()`, which evaluates 1,000. To resume a run, reuse its `output` and `run_id`.
`extra_features` lists additional numeric account columns to use as features.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.models.concurrent import run_concurrently
from regulars.models.search import RandomSearch
from regulars.models.training import build_training_table
from regulars.operators.cohorts import segmented_users
from regulars.operators.features import USAGE_FEATURES
from regulars.operators.metrics import CONFUSION_COLUMNS, net_hits
from regulars.operators.rule import ADOPTED, SEGMENTS, SPORADIC, AdoptionRule
from regulars.plans._shared import (
    register_history_inputs,
    publish_cohort_tables,
    resolve_run_folder,
)
from regulars.sources.storage import publish_if_absent, releases_scratch
from regulars.sources.tables import read_history

SHORT_SEARCH = RandomSearch(n_candidates=5)

# Keyword arguments to `build_training_table` for each experiment in the study.
EXPERIMENTS = {
    "all_features": {},
    "signup_features_only": {"drop_features": USAGE_FEATURES},
    "without_low_cohort": {"cohorts": (ADOPTED, SPORADIC)},
}


def _load_segmented_users(
    spark: SparkSession,
    data_dir: str,
    rule: AdoptionRule,
    extra_features: Sequence[str],
) -> DataFrame:
    return segmented_users(*read_history(spark, data_dir, extra_features), rule)


@releases_scratch
def fit_adoption_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cohorts: Sequence[str] = SEGMENTS,
    drop_features: Sequence[str] = (),
    extra_features: Sequence[str] = (),
    run_id: str | None = None,
    search: RandomSearch = SHORT_SEARCH,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Tune a random forest by cross-validated random search, save the best model and return the top five candidates."""
    training_df = build_training_table(
        _load_segmented_users(spark, data_dir, rule, extra_features),
        cohorts,
        drop_features,
    )
    return search.run(
        training_df, resolve_run_folder(spark, output, run_id)
    ).leaderboard


@releases_scratch
def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cohorts: Sequence[str] = SEGMENTS,
    drop_features: Sequence[str] = USAGE_FEATURES,
    extra_features: Sequence[str] = (),
    run_id: str | None = None,
    search: RandomSearch = SHORT_SEARCH,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Run the search without usage features to measure the predictive power of signup attributes alone."""
    training_df = build_training_table(
        _load_segmented_users(spark, data_dir, rule, extra_features),
        cohorts,
        drop_features,
    )
    return search.run(
        training_df, resolve_run_folder(spark, output, run_id)
    ).importances.drop("rank")


@releases_scratch
def cohort_subset_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cohorts: Sequence[str] = (ADOPTED, SPORADIC),
    drop_features: Sequence[str] = (),
    extra_features: Sequence[str] = (),
    run_id: str | None = None,
    search: RandomSearch = SHORT_SEARCH,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Run the search on a subset of cohorts to find what predicts adoption among users with enough visits."""
    training_df = build_training_table(
        _load_segmented_users(spark, data_dir, rule, extra_features),
        cohorts,
        drop_features,
    )
    return search.run(
        training_df, resolve_run_folder(spark, output, run_id)
    ).importances.drop("rank")


@releases_scratch
def custom_model_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cohorts: Sequence[str] = (ADOPTED, SPORADIC),
    drop_features: Sequence[str] = ("n_visits",),
    extra_features: Sequence[str] = (),
    run_id: str | None = None,
    search: RandomSearch = RandomSearch(n_candidates=5, metric=net_hits),
    rule: AdoptionRule = AdoptionRule(min_visits=4, max_days=14),
) -> DataFrame:
    """Search with a custom rule, cohorts, features and scorer, and return the top five with confusion counts.

    The defaults predict which frequent visitors reach four visits in two weeks, excluding the visit count
    feature. A false positive costs twice what a true positive gains. `search.metric` may be any `Scorer`.
    """
    training_df = build_training_table(
        _load_segmented_users(spark, data_dir, rule, extra_features),
        cohorts,
        drop_features,
    )
    result = search.run(training_df, resolve_run_folder(spark, output, run_id))
    confusion_df = result.fold_scores.groupBy("candidate_id").agg(
        *(F.sum(column).alias(column) for column in CONFUSION_COLUMNS)
    )
    features_col = F.lit(",".join(sorted(result.model.features))).alias("features")
    top_candidates_df = result.leaderboard.join(confusion_df, "candidate_id")
    return top_candidates_df.select(
        "rank",
        "candidate_id",
        "mean_score",
        *CONFUSION_COLUMNS,
        features_col,
        "n_users",
        "n_adopted",
    )


@releases_scratch
def resumable_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    per_sitting: int = 1,
    extra_features: Sequence[str] = (),
    run_id: str | None = None,
    search: RandomSearch = RandomSearch(n_candidates=2),
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Evaluate candidates in batches of `per_sitting`, each resuming from saved state, and return all fold scores.

    The training data is saved with the run, so the session log is read only once across all batches.
    """
    run_folder = resolve_run_folder(spark, output, run_id)
    register_history_inputs(
        spark, f"{run_folder}/input", data_dir, rule, extra_features
    )
    training_df = publish_if_absent(
        spark,
        f"{run_folder}/input/rows",
        lambda: build_training_table(
            _load_segmented_users(spark, data_dir, rule, extra_features)
        ),
    )
    for _ in range(0, search.n_candidates, per_sitting):
        scores_df = search.cross_validate(
            training_df, run_folder, stop_after=per_sitting
        )
    return scores_df.select(
        "candidate_id",
        "fold",
        "n_test",
        "tp",
        "fp",
        "fn",
        "score",
        "n_users",
        "n_adopted",
    )


@releases_scratch
def adoption_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    extra_features: Sequence[str] = (),
    run_id: str | None = None,
    search: RandomSearch = SHORT_SEARCH,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Write the feature, cohort and profile tables, then run the full, ablation and cohort subset searches.

    Returns each experiment's ranked feature importances with its best candidate's score. All three use the
    same candidates and folds, and each saves its own reports and model.
    """
    run_folder = resolve_run_folder(spark, output, run_id)
    register_history_inputs(spark, run_folder, data_dir, rule, extra_features)
    cohorts_df = publish_cohort_tables(
        *read_history(spark, data_dir, extra_features), rule, run_folder
    )

    def run_experiment(experiment: str) -> DataFrame:
        result = search.run(
            build_training_table(cohorts_df, **EXPERIMENTS[experiment]),
            f"{run_folder}/{experiment}",
        )
        return result.importances.select(F.lit(experiment).alias("experiment"), "*")

    reports = dict(run_concurrently(spark, run_experiment, EXPERIMENTS))
    return publish_if_absent(
        spark,
        f"{run_folder}/summary",
        lambda: reduce(DataFrame.unionByName, reports.values()),
    )
