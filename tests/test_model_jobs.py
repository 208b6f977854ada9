"""Tests for the model jobs on sample tables, checking held-out metrics and consistency of totals."""

import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.models.classifiers import AdoptionModel, Forest
from regulars.models.search import RandomSearch
from regulars.operators.features import BINARY_FEATURES, USAGE_FEATURES, user_features
from regulars.operators.metrics import score_predictions
from regulars.plans import history, models, searches, streams
from regulars.plans.cohorts_sql import ADOPTION_RULE_SWEEP, SEGMENTED_USERS
from regulars.plans.features_sql import EARLY_FEATURES, USER_FEATURES
from regulars.plans.history_sql import FEATURE_SNAPSHOTS
from regulars.plans.profiles_sql import THRESHOLD_RULE_SCORES
from regulars.plans.refreshes_sql import FULL_SESSION_LOG
from regulars.sources.tables import read_history, read_table
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    get_physical_plan,
    collect_rows,
    run_sql,
)

QUICK_SEARCH = RandomSearch(n_candidates=2, n_folds=2)


@pytest.fixture(scope="module")
def labels(medium_dir) -> dict[int, int]:
    return dict(
        run_sql(medium_dir, f"SELECT user_id, adopted::INT FROM ({SEGMENTED_USERS})")[1]
    )


@pytest.fixture(scope="module")
def best_threshold_f1(medium_dir) -> float:
    return run_sql(medium_dir, f"SELECT max(f1) FROM ({THRESHOLD_RULE_SCORES})")[1][0][
        0
    ]


def metric(predictions: DataFrame, name: str) -> float:
    return score_predictions(predictions.dropna(subset="label"), [name]).first()[name]


def test_adoption_study_finds_only_usage_features_predictive(
    spark, medium_dir, folder, labels, best_threshold_f1
):
    summary = searches.adoption_study(
        spark, medium_dir, folder, run_id="first", search=QUICK_SEARCH
    )
    scores = collect_as_dict(summary, "experiment", "mean_score")
    sizes = collect_as_dict(summary, "experiment", "n_users")
    assert scores["all_features"] > best_threshold_f1
    assert scores["without_low_cohort"] > best_threshold_f1
    assert 0.1 < scores["signup_features_only"] < 0.65
    assert sizes["without_low_cohort"] < sizes["all_features"] == len(labels)
    ablated = summary.where("experiment = 'signup_features_only'")
    assert set(collect_as_dict(ablated, "feature", "rank")) == set(BINARY_FEATURES)
    assert {"features", "cohorts", "profile", "summary", *scores} <= set(
        os.listdir(f"{folder}/run_id=first")
    )


def test_leaderboard_ranks_stored_candidates(spark, small_dir, folder):
    leaderboard = searches.fit_adoption_model(
        spark, small_dir, folder, run_id="a", search=QUICK_SEARCH
    )
    folds = searches.resumable_search(
        spark, small_dir, folder, run_id="a", search=QUICK_SEARCH
    ).collect()
    mean_scores = defaultdict(float)
    for row in folds:
        assert row.score == pytest.approx(2 * row.tp / (2 * row.tp + row.fp + row.fn))
        mean_scores[row.candidate_id] += row.score * row.n_test / row.n_users
    assert sum(row.tp + row.fn for row in folds) == 2 * folds[0].n_adopted
    ranked = sorted(
        mean_scores, key=lambda candidate_id: (-mean_scores[candidate_id], candidate_id)
    )
    expected = [
        (rank, candidate_id, mean_scores[candidate_id])
        for rank, candidate_id in enumerate(ranked, start=1)
    ]
    assert_same_rows(leaderboard.select("rank", "candidate_id", "mean_score"), expected)


def test_searches_respect_feature_and_cohort_filters(spark, small_dir):
    search = RandomSearch(n_candidates=1, n_folds=2)
    ablated = searches.feature_ablation(
        spark, small_dir, drop_features=["n_visits"], search=search
    )
    assert set(collect_as_dict(ablated, "feature", "importance")) == {
        *BINARY_FEATURES,
        *USAGE_FEATURES,
    } - {"n_visits"}
    subset = searches.cohort_subset_fit(
        spark, small_dir, cohorts=["adopted", "low"], search=search
    )
    expected = run_sql(
        small_dir,
        f"SELECT count(*) FROM ({SEGMENTED_USERS}) WHERE segment <> 'sporadic'",
    )[1]
    assert set(collect_rows(subset, "n_users")) == set(expected)
    with pytest.raises(ValueError, match="needs both labels"):
        searches.cohort_subset_fit(spark, small_dir, cohorts=["sporadic", "low"])


def test_all_users_are_scored_and_contributions_sum_to_probability(
    spark, medium_dir, folder, labels, best_threshold_f1
):
    predictions = models.predict_adoption(spark, medium_dir, folder)
    accounts = collect_rows(read_table(spark, medium_dir, "users"), "user_id")
    assert collect_rows(predictions, "user_id", "label") == [
        (user, labels.get(user)) for (user,) in accounts
    ]
    assert metric(predictions, "f1") > best_threshold_f1

    explanations = models.prediction_explanations(
        spark, medium_dir, model_path=f"{folder}/model"
    ).toPandas()
    by_user = explanations.groupby("user_id")
    totals = by_user["contribution"].sum() + by_user["baseline"].first()
    assert (by_user.size() == 11).all()
    assert totals.to_dict() == pytest.approx(
        collect_as_dict(predictions, "user_id", "probability"), abs=1e-9
    )
    obstacles = explanations[explanations["main_obstacle"]]
    min_by_user = by_user["contribution"].min()
    assert (
        dict(zip(obstacles["user_id"], obstacles["contribution"]))
        == min_by_user[min_by_user < 0].to_dict()
    )


def test_explanations_do_not_broadcast_leaves_when_broadcast_is_disabled(
    strained, small_dir
):
    explanations = models.prediction_explanations(
        strained, small_dir, forest=Forest(max_depth=2, n_estimators=2)
    )
    assert "SortMergeJoin [tree" in get_physical_plan(
        explanations
    ) and "BroadcastHashJoin [tree" not in get_physical_plan(explanations)
    assert explanations.count() == 11 * read_table(strained, small_dir, "users").count()


def test_custom_search_combines_rule_cohorts_features_and_scorer(
    spark, medium_dir, folder
):
    best = sorted(searches.custom_model_search(spark, medium_dir, folder).collect())
    sweep_sql = f"""
        WITH log AS (FROM engagement SEMI JOIN users USING (user_id))
        SELECT n_adopted + n_sporadic, n_adopted FROM (WITH engagement AS (FROM log) FROM ({ADOPTION_RULE_SWEEP}))
        WHERE min_visits = 4 AND max_days = 14"""
    ((n_users, n_adopted),) = run_sql(medium_dir, sweep_sql)[1]
    assert [row.rank for row in best] == [1, 2, 3, 4, 5] and best[0].tp - 2 * best[
        0
    ].fp >= 0.6 * n_adopted
    for row in best:
        assert row.tp + row.fp + row.fn + row.tn == row.n_users == n_users
        assert row.tp + row.fn == row.n_adopted == n_adopted
        assert row.mean_score == pytest.approx((row.tp - 2 * row.fp) / n_users)
        assert row.features == ",".join(
            sorted({*BINARY_FEATURES, *USAGE_FEATURES} - {"n_visits"})
        )


def test_first_week_actions_predict_adoption(spark, medium_dir, labels):
    ranked = models.extra_feature_model(spark, medium_dir)
    totals = collect_as_dict(ranked, "feature", "total")
    first = ranked.first()
    search_count_sql = """
        SELECT count(DISTINCT action_id)
        FROM product_actions JOIN users USING (user_id) SEMI JOIN engagement USING (user_id)
        WHERE lower(trim(action_name)) = 'search' AND ts >= creation_time AND ts < creation_time + INTERVAL 168 HOURS"""
    assert (
        len(totals) == 20
        and [(totals["early_search"],)] == run_sql(medium_dir, search_count_sql)[1]
    )
    assert 0.6 <= first.roc_auc <= 0.85 and (first.n_users, first.n_adopted) == (
        len(labels),
        sum(labels.values()),
    )
    assert sum(
        collect_as_dict(ranked, "feature", "importance").values()
    ) == pytest.approx(1)


def test_predictive_extra_feature_ranks_first_when_requested(
    spark, small_dir, tmp_path
):
    users, sessions = read_history(spark, small_dir)
    adopters = [
        user
        for (user,) in run_sql(
            small_dir, f"SELECT user_id FROM ({SEGMENTED_USERS}) WHERE adopted"
        )[1]
    ]
    users.withColumn("seats", F.when(F.col("user_id").isin(adopters), 5)).write.parquet(
        f"{tmp_path}/users.parquet"
    )
    sessions.write.parquet(f"{tmp_path}/engagement.parquet")
    ranked = models.feature_importances(
        spark, str(tmp_path), extra_features=["seats"], forest=Forest(max_depth=3)
    )
    assert (
        collect_as_dict(ranked, "rank", "feature")[1] == "seats"
        and ranked.count() == 12
    )
    assert "seats" not in read_history(spark, str(tmp_path))[0].columns
    with pytest.raises(ValueError, match="no extra numeric column name, chairs"):
        models.feature_importances(
            spark, str(tmp_path), extra_features=["name", "chairs"]
        )


def test_backtest_scores_each_month_with_quarterly_model(spark, medium_dir):
    predictions = history.adoption_backtest(spark, medium_dir)
    not_adopted_sql = f"""SELECT user_id, as_of, date_trunc('quarter', as_of)::DATE, label FROM ({FEATURE_SNAPSHOTS})
                  WHERE segment <> 'adopted' AND as_of >= '2024-01-01'"""
    assert_same_rows(
        predictions.drop("probability", "prediction"),
        run_sql(medium_dir, not_adopted_sql)[1],
    )
    assert metric(predictions, "roc_auc") >= 0.8


def test_usage_features_rank_highest_by_model_and_permutation_importance(
    spark, medium_dir
):
    ranked = collect_rows(
        models.feature_importances(spark, medium_dir), "rank", "feature", "importance"
    )
    assert {name for _, name, _ in ranked[:3]} == set(USAGE_FEATURES)
    assert sum(importance for _, _, importance in ranked) == pytest.approx(1)
    top = max(
        models.permutation_importances(spark, medium_dir).collect(),
        key=lambda row: row.importance,
    )
    assert top.feature in USAGE_FEATURES and top.base_f1 > 0.85 and top.importance > 0.1


def test_held_out_predictions_beat_any_visit_threshold(
    spark, medium_dir, labels, best_threshold_f1
):
    predictions = models.cross_validated_predictions(spark, medium_dir)
    assert collect_rows(predictions, "user_id", "label") == sorted(labels.items())
    assert best_threshold_f1 < metric(predictions, "f1") < 0.97


def test_fold_scores_and_calibration_cover_the_same_users(spark, small_dir):
    forest = Forest(max_depth=4, n_estimators=10)
    folds = models.cross_validated_scores(spark, small_dir, forest=forest).collect()
    bins = models.prediction_calibration(spark, small_dir, forest=forest).collect()
    assert len(folds) == 5 and all(fold.roc_auc > 0.9 for fold in folds)
    assert sum(fold.n_test for fold in folds) == sum(row.n_users for row in bins)
    assert sum(fold.tp + fold.fn for fold in folds) == round(
        sum(row.n_users * row.adopted_share for row in bins)
    )


def test_early_usage_predicts_adoption_for_newer_accounts(spark, medium_dir, folder):
    predictions = models.early_adoption_model(spark, medium_dir, folder)
    new_users_sql = f"SELECT user_id, label, early_visits FROM ({EARLY_FEATURES}) WHERE signup_date >= '2024-04-01'"
    assert_same_rows(
        predictions.select("user_id", "label", "early_visits"),
        run_sql(medium_dir, new_users_sql)[1],
    )
    assert metric(predictions, "roc_auc") >= 0.75
    assert not set(AdoptionModel.load(spark, f"{folder}/model").features) & set(
        USAGE_FEATURES
    )


def test_backward_elimination_retains_a_usage_feature(spark, medium_dir):
    steps = collect_rows(models.backward_feature_elimination(spark, medium_dir))
    assert [step[0] for step in steps] == list(range(1, 12))
    assert len({step[1] for step in steps}) == 11 and steps[0][1] in USAGE_FEATURES
    assert all(
        importance <= 1 / n and (f1 > 0.7 or n < 3) for n, _, importance, f1, _ in steps
    )


def test_every_classifier_predicts_every_user_once(
    spark, medium_dir, labels, best_threshold_f1
):
    rows = models.classifier_comparison(spark, medium_dir).collect()
    assert len(rows) == 3 and max(row.f1 for row in rows) > best_threshold_f1
    for row in rows:
        assert (row.tp + row.fn, row.tp + row.fp + row.fn + row.tn) == (
            sum(labels.values()),
            len(labels),
        )
        assert row.f1 >= 0.7


def test_clusters_explain_most_usage_variance(spark, medium_dir):
    cluster_by_user = collect_as_dict(
        models.usage_clusters(spark, medium_dir), "user_id", "cluster"
    )
    log_exprs = ", ".join(f"ln(1 + greatest({name}, 0))" for name in USAGE_FEATURES)
    points = pd.DataFrame(
        run_sql(medium_dir, f"SELECT user_id, {log_exprs} FROM ({SEGMENTED_USERS})")[1]
    ).set_index(0)
    points = (points - points.mean()) / points.std()
    residuals = points - points.groupby(cluster_by_user).transform("mean")
    assert set(cluster_by_user.values()) == {0, 1, 2, 3} and len(
        cluster_by_user
    ) == len(points)
    assert (residuals**2).sum().sum() <= 0.4 * (points**2).sum().sum()


def test_streaming_scores_match_batch_predictions_on_final_features(
    spark, awkward_dir, folder
):
    scores = streams.stream_adoption_predictions(spark, awkward_dir, folder)
    feed_users_sql = f"""
        WITH log AS ({FULL_SESSION_LOG})
        SELECT user_id, n_visits, intersession_mu FROM (WITH engagement AS (FROM log) {USER_FEATURES})
        SEMI JOIN engagement_feed USING (user_id)"""
    assert_same_rows(
        scores.select("user_id", "n_visits", "intersession_mu"),
        run_sql(awkward_dir, feed_users_sql)[1],
    )
    users, sessions = read_history(spark, awkward_dir)
    feed = (
        read_table(spark, awkward_dir, "engagement_feed")
        .distinct()
        .select(*sessions.columns)
    )
    batch_df = user_features(users, sessions.union(feed)).join(
        feed, "user_id", "left_semi"
    )
    assert_same_rows(
        scores,
        AdoptionModel.load(spark, f"{folder}/model")
        .predict(batch_df)
        .select(*scores.columns),
    )
