"""Evaluate models and features on held-out users."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from regulars.functions.values import named
from regulars.models.classifiers import (
    AdoptionModel,
    BoostedTrees,
    Classifier,
    Forest,
    Logistic,
)
from regulars.models.concurrent import run_concurrently
from regulars.models.training import TrainingData
from regulars.operators.metrics import (
    CONFUSION_COLUMNS,
    count_metric,
    score_predictions,
)
from regulars.sources.storage import materialize
from regulars.sources.tables import create_small_table

CANDIDATE_CLASSIFIERS = {
    "boosted_trees": BoostedTrees(),
    "random_forest": Forest(max_depth=9),
    "logistic_regression": Logistic(),
}

# The held-out fold for evaluations that need only one train/test split.
_TEST_FOLD = 0
_USERS_PER_PERMUTATION_GROUP = 50_000


def held_out_scores(
    data: TrainingData,
    model: AdoptionModel,
    fold: int,
    metrics: Sequence[str] = ("f1",),
) -> Row:
    """Return a model's confusion matrix counts and metrics on one fold."""
    return score_predictions(model.predict(data.held_out(fold)), metrics).collect()[0]


def cross_validated_predictions(
    data: TrainingData, classifier: Classifier = Forest()
) -> DataFrame:
    """Return an out-of-fold prediction for every training user."""

    def predict_fold(fold: int) -> DataFrame:
        predictions = AdoptionModel.fit(data, classifier, hold_out=fold).predict(
            data.held_out(fold)
        )
        return materialize(
            predictions.select("user_id", "label", "fold", "probability", "prediction")
        )

    predictions_by_fold = dict(
        run_concurrently(data.rows.sparkSession, predict_fold, data.folds)
    )
    return reduce(DataFrame.unionByName, predictions_by_fold.values())


def mean_held_out_score(
    data: TrainingData, metric: str, classifier: Classifier = Forest()
) -> float:
    """Cross-validate the classifier and return the mean of `metric` across folds."""

    def score_fold(fold: int) -> float:
        return held_out_scores(
            data, AdoptionModel.fit(data, classifier, hold_out=fold), fold, [metric]
        )[metric]

    return fmean(
        score
        for _, score in run_concurrently(data.rows.sparkSession, score_fold, data.folds)
    )


def compare_classifiers(
    data: TrainingData, classifiers: Mapping[str, Classifier] = CANDIDATE_CLASSIFIERS
) -> DataFrame:
    """Return each classifier's confusion matrix counts and F1 over its pooled out-of-fold predictions."""
    spark = data.rows.sparkSession

    def score_trial(trial: tuple[str, int]) -> Row:
        name, fold = trial
        return held_out_scores(
            data, AdoptionModel.fit(data, classifiers[name], hold_out=fold), fold
        )

    totals = defaultdict(Counter)
    for (name, _), scores in run_concurrently(
        spark, score_trial, product(classifiers, data.folds)
    ):
        totals[name].update({column: scores[column] for column in CONFUSION_COLUMNS})
    rows = [
        (name, *(totals[name][column] for column in CONFUSION_COLUMNS))
        for name in classifiers
    ]
    counts = create_small_table(
        spark, rows, "model string, tp long, fp long, fn long, tn long"
    )
    return counts.withColumns({"f1": count_metric("f1"), **data.sizes()})


def permute_each_feature(
    df: DataFrame, features: Sequence[str], n_rows: int, seed: int
) -> DataFrame:
    """Return the original rows (`shuffled` is null) plus one copy per feature with only that feature permuted.

    Users are grouped and ordered by a seeded hash, and values are cyclically shifted by one row within each group.
    Any user's value can be assigned to any other user, and all features share one shuffle instead of a sort each.
    """
    user_hash = F.xxhash64("user_id", F.lit(seed), F.lit("seat"))
    n_groups = max(1, math.ceil(n_rows / _USERS_PER_PERMUTATION_GROUP))
    group_window = Window.partitionBy("circle").orderBy("seat", "user_id")
    values = F.struct(*map(named, features))
    return (
        df.withColumns(
            {"seat": user_hash, "circle": F.pmod(user_hash, F.lit(n_groups))}
        )
        .withColumn(
            "neighbour",
            F.coalesce(
                F.lead(values).over(group_window), F.first(values).over(group_window)
            ),
        )
        .withColumn("shuffled", F.explode(F.lit([None, *features])))
        .select(
            "user_id",
            "label",
            "shuffled",
            *(
                F.when(F.col("shuffled") == name, F.col("neighbour")[name])
                .otherwise(named(name))
                .alias(name)
                for name in features
            ),
        )
    )


def permutation_importances(
    data: TrainingData, classifier: Classifier = Forest()
) -> DataFrame:
    """Return the drop in a single model's F1 when each feature is permuted within the held-out fold."""
    model = AdoptionModel.fit(data, classifier, hold_out=_TEST_FOLD)
    permuted = permute_each_feature(
        data.held_out(_TEST_FOLD),
        data.features,
        data.users_by_fold[_TEST_FOLD],
        data.seed,
    )
    scores = score_predictions(model.predict(permuted), ["f1"], by=["shuffled"]).select(
        "shuffled", "f1"
    )
    f1 = defaultdict(float, scores.collect())
    return create_small_table(
        data.rows.sparkSession,
        [
            (name, f1[None], f1[name], f1[None] - f1[name], data.n_users)
            for name in data.features
        ],
        "feature string, base_f1 double, shuffled_f1 double, importance double, n_users long",
    )


def eliminate_features(
    data: TrainingData, forest: Forest = Forest(max_depth=6, n_estimators=20)
) -> DataFrame:
    """Run recursive feature elimination until no features remain, reporting the held-out F1 at each step."""
    remaining_features = list(data.features)
    steps = []
    while remaining_features:
        model = AdoptionModel.fit(
            data, forest, hold_out=_TEST_FOLD, features=remaining_features
        )
        importance, weakest_feature = min(
            (value, name) for name, value in model.importances().items()
        )
        steps.append((len(remaining_features), weakest_feature, importance, model))
        remaining_features.remove(weakest_feature)
    spark = data.rows.sparkSession
    step_scores = run_concurrently(
        spark, lambda step: held_out_scores(data, step[-1], _TEST_FOLD).f1, steps
    )
    return create_small_table(
        spark,
        sorted(
            ((*step[:-1], f1, data.n_users) for step, f1 in step_scores), reverse=True
        ),
        "n_features int, weakest_feature string, importance double, f1 double, n_users long",
    )
