"""Jobs that train, evaluate and explain adoption models with fixed hyperparameters.

`extra_features` lists additional numeric account columns to train on. Each fit uses at most
`max_training_rows` labelled users; scores and predictions always cover all labelled users.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.values import named
from regulars.models import clusters, explanations, validation
from regulars.models.classifiers import AdoptionModel, Forest
from regulars.models.training import (
    MAX_TRAINING_ROWS,
    labelled_accounts,
    training_data,
    build_training_table,
)
from regulars.operators import metrics
from regulars.operators.actions import with_early_action_counts
from regulars.operators.cohorts import segmented_users
from regulars.operators.early import EARLY_FEATURES, early_features
from regulars.operators.features import (
    BINARY_FEATURES,
    USAGE_FEATURES,
    account_features,
)
from regulars.operators.rule import AdoptionRule
from regulars.plans._shared import resolve_run_folder, train_and_save
from regulars.sources.storage import (
    materialize,
    resolve_output_folder,
    publish,
    releases_scratch,
)
from regulars.sources.tables import read_history, read_table


def _load_training_table(
    spark: SparkSession,
    data_dir: str,
    rule: AdoptionRule,
    extra_features: Sequence[str],
) -> DataFrame:
    return build_training_table(
        segmented_users(*read_history(spark, data_dir, extra_features), rule)
    )


@releases_scratch
def predict_adoption(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_path: str | None = None,
    extra_features: Sequence[str] = (),
    rule: AdoptionRule = AdoptionRule(),
    forest: Forest = Forest(),
    seed: int = 0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Load a random forest and write its prediction for every account.

    If `model_path` is not provided, a new model is trained and saved first.
    """
    output_folder = resolve_output_folder(spark, output)
    accounts = labelled_accounts(*read_history(spark, data_dir, extra_features), rule)
    if model_path is None:
        model_path = f"{output_folder}/model"
        accounts = materialize(accounts)
        train_and_save(accounts, model_path, forest, seed, max_training_rows)
    predictions = AdoptionModel.load(spark, model_path).predict(accounts)
    return publish(
        predictions.select("user_id", "label", "probability", "prediction"),
        f"{output_folder}/predictions",
    )


def prediction_explanations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_path: str | None = None,
    extra_features: Sequence[str] = (),
    rule: AdoptionRule = AdoptionRule(),
    forest: Forest = Forest(),
    seed: int = 0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Decompose each account's adoption probability into feature contributions and report the most negative one.

    If `model_path` is not provided, a new model is trained and saved first.
    """
    accounts = materialize(
        labelled_accounts(*read_history(spark, data_dir, extra_features), rule)
    )
    if model_path is None:
        model_path = f"{resolve_output_folder(spark, output)}/model"
        train_and_save(accounts, model_path, forest, seed, max_training_rows)
    return explanations.explain_predictions(accounts, model_path)


def early_adoption_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    train_before: date = date(2024, 4, 1),
    extra_features: Sequence[str] = (),
    forest: Forest = Forest(max_depth=5, n_estimators=40, min_samples_leaf=5),
    seed: int = 0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train on the first two weeks of accounts created before `train_before`; predict later adoption for the rest."""
    users, sessions = read_history(spark, data_dir, extra_features)
    signup_features = account_features(users).select(
        "user_id", *BINARY_FEATURES, *extra_features
    )
    accounts = materialize(
        early_features(users, sessions).join(signup_features, "user_id")
    )
    is_train = F.col("signup_date") < train_before
    train_df = accounts.filter(is_train).select(
        "user_id", "label", *EARLY_FEATURES, *BINARY_FEATURES, *extra_features
    )
    model = train_and_save(
        train_df,
        f"{resolve_output_folder(spark, output)}/model",
        forest,
        seed,
        max_training_rows,
    )
    predictions = model.predict(accounts.filter(~is_train))
    return predictions.select(
        "user_id", "label", "early_visits", "probability", "prediction"
    )


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    run_id: str | None = None,
    extra_features: Sequence[str] = (),
    rule: AdoptionRule = AdoptionRule(),
    forest: Forest = Forest(),
    seed: int = 0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a random forest to predict adoption and write its features ranked by importance."""
    labelled_df = _load_training_table(spark, data_dir, rule, extra_features)
    with training_data(
        labelled_df, seed=seed, max_training_rows=max_training_rows
    ) as data:
        importances = AdoptionModel.fit(data, forest).ranked_importances(spark)
    report = importances.withColumn("n_users", data.sizes()["n_users"])
    return publish(report, f"{resolve_run_folder(spark, output, run_id)}/importances")


@releases_scratch
def extra_feature_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    run_id: str | None = None,
    drop_features: Sequence[str] = USAGE_FEATURES,
    extra_features: Sequence[str] = (),
    early_hours: int = 168,
    rule: AdoptionRule = AdoptionRule(),
    forest: Forest = Forest(max_depth=6, n_estimators=40, min_samples_leaf=5),
    seed: int = 0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Add first-week action counts as features, train and save a random forest, and write its feature importances.

    Each row includes the feature's `total` over the training rows and the model's cross-validated `roc_auc`.
    """
    users, sessions = read_history(spark, data_dir, extra_features)
    accounts = with_early_action_counts(
        users, read_table(spark, data_dir, "product_actions"), early_hours=early_hours
    )
    labelled_df = build_training_table(
        segmented_users(accounts, sessions, rule), drop_features=drop_features
    )
    run_folder = resolve_run_folder(spark, output, run_id)
    with training_data(
        labelled_df, seed=seed, many_fits=True, max_training_rows=max_training_rows
    ) as data:
        model = AdoptionModel.fit(data.for_single_fit(), forest)
        model.save(spark, f"{run_folder}/model")
        feature_totals = data.rows.agg(
            *(F.sum(named(name)).cast("long").alias(name) for name in data.features)
        )
        report = (
            model.ranked_importances(spark)
            .join(feature_totals.unpivot([], None, "feature", "total"), "feature")
            .select("rank", "feature", "total", "importance")
            .withColumns(
                {
                    "roc_auc": F.lit(
                        validation.mean_held_out_score(data, "roc_auc", forest)
                    ),
                    **data.sizes(),
                }
            )
        )
        return publish(report, f"{run_folder}/importances").drop("rank")


def cross_validated_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_features: Sequence[str] = (),
    rule: AdoptionRule = AdoptionRule(),
    forest: Forest = Forest(),
    seed: int = 0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return an out-of-fold prediction for each labelled user, for error analysis."""
    labelled_df = _load_training_table(spark, data_dir, rule, extra_features)
    return _predict_out_of_fold(labelled_df, forest, seed, max_training_rows)


def _predict_out_of_fold(
    labelled_df: DataFrame, forest: Forest, seed: int, max_training_rows: int
) -> DataFrame:
    with training_data(
        labelled_df, seed=seed, many_fits=True, max_training_rows=max_training_rows
    ) as data:
        return validation.cross_validated_predictions(data, forest)


def cross_validated_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_features: Sequence[str] = (),
    rule: AdoptionRule = AdoptionRule(),
    forest: Forest = Forest(),
    seed: int = 0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Compute every metric per fold on out-of-fold predictions, to help choose a tuning metric."""
    labelled_df = _load_training_table(spark, data_dir, rule, extra_features)
    predictions = _predict_out_of_fold(labelled_df, forest, seed, max_training_rows)
    return metrics.score_predictions(predictions, metrics.METRICS, by=["fold"])


def prediction_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    n_bins: int = 10,
    extra_features: Sequence[str] = (),
    rule: AdoptionRule = AdoptionRule(),
    forest: Forest = Forest(),
    seed: int = 0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Compare out-of-fold probabilities, which class balancing inflates, with observed adoption rates."""
    labelled_df = _load_training_table(spark, data_dir, rule, extra_features)
    return metrics.compute_calibration_curve(
        _predict_out_of_fold(labelled_df, forest, seed, max_training_rows), n_bins
    )


def permutation_importances(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_features: Sequence[str] = (),
    rule: AdoptionRule = AdoptionRule(),
    forest: Forest = Forest(),
    seed: int = 0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Measure the drop in held-out F1 when each feature is permuted, to cross-check impurity-based importances."""
    labelled_df = _load_training_table(spark, data_dir, rule, extra_features)
    with training_data(
        labelled_df, seed=seed, max_training_rows=max_training_rows
    ) as data:
        return validation.permutation_importances(data, forest)


def backward_feature_elimination(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_features: Sequence[str] = (),
    rule: AdoptionRule = AdoptionRule(),
    seed: int = 0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Iteratively drop the least important feature to find how many are needed to predict adoption well."""
    labelled_df = _load_training_table(spark, data_dir, rule, extra_features)
    with training_data(
        labelled_df, seed=seed, max_training_rows=max_training_rows
    ) as data:
        return validation.eliminate_features(data)


def classifier_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_features: Sequence[str] = (),
    rule: AdoptionRule = AdoptionRule(),
    seed: int = 0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Compare the random forest with logistic regression and boosted trees on the same features and folds."""
    labelled_df = _load_training_table(spark, data_dir, rule, extra_features)
    with training_data(
        labelled_df, seed=seed, many_fits=True, max_training_rows=max_training_rows
    ) as data:
        return validation.compare_classifiers(data)


def usage_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    n_clusters: int = 4,
    rule: AdoptionRule = AdoptionRule(),
    seed: int = 0,
) -> DataFrame:
    """Cluster users by usage with k-means and return each user's cluster and cohort."""
    return clusters.usage_clusters(
        segmented_users(*read_history(spark, data_dir), rule), n_clusters, seed=seed
    )
