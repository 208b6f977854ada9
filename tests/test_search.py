"""Tests for random hyperparameter search on synthetic users with a known signal."""

import os
import statistics
from dataclasses import asdict, replace

import pytest
from pyspark.sql import functions as F

from regulars.models.classifiers import AdoptionModel, Forest, Logistic
from regulars.models.search import SEARCH_SPACE, RandomSearch
from regulars.models.training import training_data, build_training_table
from regulars.models.validation import cross_validated_predictions, permute_each_feature
from tests.support import assert_same_rows, get_file_mtimes, interrupt, collect_rows

SEARCH = RandomSearch(n_candidates=2, n_folds=2)


def create_synthetic_training_table(spark, n_users: int = 300):
    """Create a training table where `signal` determines the label and `noise` and `constant` are uninformative."""
    return spark.range(n_users).select(
        F.col("id").alias("user_id"),
        (F.col("id") % 4 == 0).cast("int").alias("label"),
        (F.col("id") % 4).alias("signal"),
        F.pmod(F.hash("id"), F.lit(7)).alias("noise"),
        F.lit(1).alias("constant"),
    )


def test_candidates_cover_search_space_and_are_deterministic_per_seed():
    candidates = [asdict(forest) for forest in RandomSearch().candidates().values()]
    assert len(candidates) == 1000
    assert {name: {params[name] for params in candidates} for name in SEARCH_SPACE} == {
        name: set(values) for name, values in SEARCH_SPACE.items()
    }
    assert (
        SEARCH.candidates()
        == SEARCH.candidates()
        != replace(SEARCH, seed=1).candidates()
    )


def test_stopped_search_resumes_without_refitting(spark, tmp_path, folder, monkeypatch):
    partial_scores = SEARCH.cross_validate(
        create_synthetic_training_table(spark), folder, stop_after=1
    )
    assert collect_rows(partial_scores, "candidate_id", "fold") == [(1, 0), (1, 1)]
    initial_mtimes = get_file_mtimes(folder)
    fit_calls = []
    original_fit = AdoptionModel.fit

    def fit_spy(data, settings, hold_out=None):
        fit_calls.append((settings, hold_out))
        return original_fit(data, settings, hold_out)

    monkeypatch.setattr(AdoptionModel, "fit", fit_spy)
    result = SEARCH.run(create_synthetic_training_table(spark).repartition(3), folder)
    assert set(fit_calls) == {
        (SEARCH.candidates()[2], 0),
        (SEARCH.candidates()[2], 1),
        (result.settings, None),
    }
    assert initial_mtimes.items() <= get_file_mtimes(folder).items()
    assert {"candidates", "leaderboard", "importances", "model"} <= set(
        os.listdir(folder)
    )

    importances = result.model.importances()
    assert result.mean_score > 0.95
    assert list(importances) == ["signal", "noise", "constant"]
    assert importances["constant"] == 0 and sum(importances.values()) == pytest.approx(
        1
    )

    uninterrupted_scores = SEARCH.cross_validate(
        create_synthetic_training_table(spark), str(tmp_path / "unbroken")
    )
    monkeypatch.setattr(AdoptionModel, "fit", interrupt)
    assert_same_rows(
        SEARCH.cross_validate(create_synthetic_training_table(spark), folder),
        uninterrupted_scores,
    )
    reloaded = SEARCH.run(create_synthetic_training_table(spark), folder).model
    assert reloaded.features == ["signal", "noise", "constant"]
    assert_same_rows(
        reloaded.predict(create_synthetic_training_table(spark)),
        result.model.predict(create_synthetic_training_table(spark)),
    )
    with pytest.raises(ValueError, match="another data"):
        SEARCH.run(create_synthetic_training_table(spark, 299), folder)


def test_metric_is_configurable(spark, folder):
    scores = replace(SEARCH, n_candidates=1, metric="neg_log_loss").cross_validate(
        create_synthetic_training_table(spark), folder
    )
    assert all(score < 0 for (score,) in collect_rows(scores, "score"))
    with pytest.raises(ValueError, match="unknown metric: auc"):
        RandomSearch(metric="auc")


def test_custom_scorer_determines_top_five_candidates(spark, folder):
    def mean_probability(label, prediction, probability):
        return F.avg(probability)

    search = replace(SEARCH, n_candidates=6, metric=mean_probability)
    result = search.run(create_synthetic_training_table(spark), folder)
    candidate_stats = []
    for candidate_id, settings in search.candidates().items():
        sizes, scores = zip(
            *collect_rows(
                result.fold_scores.filter(F.col("candidate_id") == candidate_id),
                "n_test",
                "score",
            )
        )
        mean = round(statistics.fmean(scores, sizes), 9)
        std = round(statistics.pstdev(scores), 9)
        candidate_stats.append((mean, std, candidate_id, settings.n_estimators))
    expected = [
        (rank, *row)
        for rank, row in enumerate(sorted(candidate_stats, reverse=True)[:5], start=1)
    ]
    leaderboard = result.leaderboard.select(
        "rank", "mean_score", "std_score", "candidate_id", "n_estimators"
    )
    assert_same_rows(leaderboard, expected)
    with pytest.raises(ValueError, match="another metric"):
        replace(search, metric=lambda label, prediction, probability: F.avg(label)).run(
            create_synthetic_training_table(spark), folder
        )


def test_min_samples_leaf_is_respected_on_large_dataset(spark):
    is_rare = F.col("id") < 12
    label = (is_rare | (F.col("id") % 2 == 0)).cast("int")
    users = (
        spark.range(400_000)
        .select("id", label, is_rare.cast("int"))
        .toDF("user_id", "label", "rare")
    )
    with training_data(users) as data:
        assert sum(data.sampled_by_fold) == 400_000

        def detects_rare_group(min_samples_leaf: int) -> bool:
            # MLlib picks split thresholds from a sample of the rows unless the feature is marked as binary.
            flag = (
                F.col("rare")
                .cast("double")
                .alias("rare", metadata={"ml_attr": {"type": "binary"}})
            )
            annotated_data = replace(data, sample=data.sample.withColumn("rare", flag))
            model = AdoptionModel.fit(
                annotated_data,
                Forest(n_estimators=12, min_samples_leaf=min_samples_leaf),
            )
            return model.predict(users.filter("user_id = 1")).first().probability > 0.55

        assert detects_rare_group(2) and not detects_rare_group(40)


def test_max_training_rows_limits_training_but_not_scoring(spark, folder):
    search = replace(SEARCH, n_candidates=1, max_training_rows=200)
    scores = search.cross_validate(create_synthetic_training_table(spark, 3000), folder)
    assert collect_rows(scores.agg(F.sum("n_test"), F.sum("tp"), F.max("n_users"))) == [
        (3000, 750, 3000)
    ]
    with pytest.raises(ValueError, match="another max_training_rows"):
        replace(search, max_training_rows=300).cross_validate(
            create_synthetic_training_table(spark, 3000), folder
        )
    with training_data(
        create_synthetic_training_table(spark, 3000).filter(
            "label = 0 OR user_id < 120"
        ),
        2,
        max_training_rows=200,
    ) as data:
        assert collect_rows(data.sample.groupBy("label").count()) == [(0, 170), (1, 30)]
        assert_same_rows(
            data.weighted().groupBy("label").sum("weight"), [(0.0, 100.0), (1.0, 100.0)]
        )
        assert (
            cross_validated_predictions(data, Forest(n_estimators=3)).count()
            == data.n_users
            == 2280
        )


def test_logistic_model_exposes_feature_names(spark):
    with training_data(create_synthetic_training_table(spark)) as data:
        assert AdoptionModel.fit(data, Logistic(max_iterations=2)).features == [
            "signal",
            "noise",
            "constant",
        ]


@pytest.mark.parametrize("condition", ["label = 0", "label = 1", "false"])
def test_training_requires_both_labels(spark, folder, condition):
    with pytest.raises(ValueError, match="needs both labels"):
        SEARCH.run(create_synthetic_training_table(spark).filter(condition), folder)


def test_unknown_features_are_rejected(spark):
    segmented = (
        create_synthetic_training_table(spark)
        .withColumnRenamed("label", "adopted")
        .withColumn("segment", F.lit("low"))
    )
    with pytest.raises(ValueError, match="unknown feature: user_id"):
        build_training_table(segmented, drop_features=["noise", "user_id"])


def test_training_split_excludes_held_out_fold_and_balances_class_weights(spark):
    with training_data(
        create_synthetic_training_table(spark).withColumn("own_id", F.col("user_id"))
    ) as data:
        train_df = data.weighted(hold_out=2)
        train_ids = set(collect_rows(train_df, "own_id"))
        test_ids = set(collect_rows(data.held_out(2), "user_id"))
        assert not train_ids & test_ids and len(train_ids | test_ids) == 300
        assert_same_rows(
            train_df.groupBy("label").sum("weight"),
            [(0.0, len(train_ids) / 2), (1.0, len(train_ids) / 2)],
        )


def test_model_trained_without_adopters_predicts_negative_class(spark):
    with training_data(
        create_synthetic_training_table(spark, 40).filter("label = 0 OR user_id = 0")
    ) as data:
        fold = data.adopted_by_fold.index(1)
        predictions = AdoptionModel.fit(data, hold_out=fold).predict(
            data.held_out(fold)
        )
        assert set(collect_rows(predictions, "probability", "prediction")) == {(0, 0)}


@pytest.mark.parametrize("claimed_rows", [300, 200_000])
def test_permutes_one_feature_at_a_time(spark, claimed_rows):
    df = create_synthetic_training_table(spark).withColumn("noise", F.col("user_id"))
    variants = permute_each_feature(df, ["signal", "noise"], claimed_rows, seed=0)
    assert_same_rows(
        variants.filter("shuffled IS NULL").drop("shuffled"), df.drop("constant")
    )
    permuted_df = variants.filter("shuffled = 'noise'")
    assert collect_rows(permuted_df, "user_id", "signal") == collect_rows(
        df, "user_id", "signal"
    )
    assert collect_rows(permuted_df, "noise") == collect_rows(df, "noise")
    assert abs(permuted_df.stat.corr("noise", "user_id")) < 0.2
