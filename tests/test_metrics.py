"""Tests for classification metrics, class weights and cross-validation folds."""

import math
import random

import pytest
from pyspark.sql import functions as F

from regulars.models.training import assign_folds, class_weights
from regulars.operators.metrics import (
    METRICS,
    compute_calibration_curve,
    score_predictions,
)
from regulars.plans.training import group_folds, search_report
from regulars.sources.tables import read_table, create_small_table
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    get_file_mtimes,
    collect_rows,
    write_tables,
)


def create_predictions(spark, rows: list[tuple[int, float]]):
    labeled_df = create_small_table(spark, rows, "label int, probability double")
    return labeled_df.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def test_f1_is_computed_for_positive_class(spark):
    rows = [(1, 0.9)] * 2 + [(1, 0.1), (0, 0.9)] + [(0, 0.1)] * 6
    scores = score_predictions(create_predictions(spark, rows), METRICS).first()
    assert (scores.n_test, scores.tp, scores.fp, scores.fn, scores.tn) == (
        10,
        2,
        1,
        1,
        6,
    )
    assert (scores.f1, scores.precision, scores.recall) == pytest.approx([2 / 3] * 3)
    assert (scores.accuracy, scores.f1_weighted, scores.f1_macro) == pytest.approx(
        [0.8, 0.8, 16 / 21]
    )
    assert scores.neg_log_loss == pytest.approx(
        0.8 * math.log(0.9) + 0.2 * math.log(0.1)
    )


def test_ranking_metrics_match_pairwise_brute_force(spark):
    rng = random.Random(0)
    rows = [(rng.randrange(2), rng.randrange(12) / 11) for _ in range(80)]
    positives, negatives = (
        [score for label, score in rows if label == target_label]
        for target_label in (1, 0)
    )
    pairwise_wins = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
    precisions = [
        sum(p >= threshold for p in positives)
        / sum(score >= threshold for _, score in rows)
        for threshold in positives
    ]
    scores = score_predictions(
        create_predictions(spark, rows), ["roc_auc", "average_precision"]
    ).first()
    assert scores.roc_auc == pytest.approx(sum(pairwise_wins) / len(pairwise_wins))
    assert scores.average_precision == pytest.approx(sum(precisions) / len(precisions))


@pytest.mark.parametrize("rows", [[], [(0, 0.1)]])
def test_undefined_metrics_are_zero(spark, rows):
    metrics = ["f1", "precision", "recall", "roc_auc", "average_precision"]
    scores_df = score_predictions(create_predictions(spark, rows), metrics)
    assert collect_rows(scores_df, "n_test", *metrics) == [(len(rows), 0, 0, 0, 0, 0)]


def test_calibration_bins_include_probabilities_zero_and_one(spark):
    calibration_df = compute_calibration_curve(
        create_predictions(spark, [(0, 0.0), (0, 0.5), (1, 0.7), (1, 1.0)]), n_bins=2
    )
    assert_same_rows(calibration_df, [(0.0, 1, 0.0, 0.0), (0.5, 3, 2.2 / 3, 2 / 3)])


def test_single_class_weights_are_one_half(spark):
    users_df = spark.range(3).select(
        F.col("id").alias("user_id"), F.lit(0).alias("label")
    )
    assert set(
        collect_as_dict(class_weights(users_df), "user_id", "weight").values()
    ) == {0.5}


def test_folds_are_grouped_by_user_and_balanced(spark, medium_dir):
    folds_df = group_folds(spark, medium_dir)
    assert_same_rows(
        folds_df.drop("fold"),
        read_table(spark, medium_dir, "engagement").dropna(subset="user_id"),
    )
    user_folds = collect_rows(folds_df.select("user_id", "fold").distinct())
    n_users = len(dict(user_folds))
    assert len(user_folds) == n_users
    for fold in range(5):
        assert abs(
            sum(assigned_fold == fold for _, assigned_fold in user_folds) - n_users / 5
        ) <= 2 * math.sqrt(n_users)


def test_folds_depend_on_seed_but_not_partitioning(spark):
    users_df = spark.range(200).toDF("user_id")
    assert collect_rows(assign_folds(users_df)) == collect_rows(
        assign_folds(users_df.repartition(3))
    )
    assert collect_rows(assign_folds(users_df)) != collect_rows(
        assign_folds(users_df, seed=1)
    )


def test_overwriting_search_report_preserves_other_runs(spark, tmp_path, folder):
    def write_trial_log(name: str, *trials: tuple[int, int, float | None]) -> str:
        rows = [
            (trial_id, run_id, None, [{"n_test": 1, "score": score}])
            for trial_id, run_id, score in trials
        ]
        return write_tables(tmp_path / name, search_trials=rows)

    search_report(
        spark,
        write_trial_log(
            "first", (1, 10, 0.5), (2, 10, 0.6), (3, 20, 0.7), (4, 30, 0.1)
        ),
        folder,
    )
    mtimes_before = get_file_mtimes(folder)
    reports_df = search_report(
        spark, write_trial_log("second", (1, 10, 0.9), (4, 30, None)), folder
    )
    assert collect_rows(reports_df, "run_id", "rank", "trial_id", "mean_score") == [
        (10, 1, 1, 0.9),
        (20, 1, 3, 0.7),
    ]
    assert mtimes_before.items() <= get_file_mtimes(folder).items()
