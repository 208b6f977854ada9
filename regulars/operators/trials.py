"""Aggregation and ranking of hyperparameter tuning trials.

A trial is a row `(trial_id, run_id, params, folds)`, where `folds` holds each fold's `n_test` and `score`.
The same code ranks both historical run logs and this library's own search results.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores are compared at this precision, so that floating-point summation order can't break a tie.
SCORE_DECIMALS = 9


def summarize_folds(trials: DataFrame) -> DataFrame:
    """Add each trial's mean score, weighted by held-out rows, and its unweighted population standard deviation.

    Folds with no held-out rows or a non-finite score, such as those from failed fits, are excluded.
    """

    def is_valid_fold(fold: Column) -> Column:
        return (fold["n_test"] > 0) & (F.abs(fold["score"]) < float("inf"))

    def sum_over_folds(
        value_fn: Callable[[Column], Column], data_type: str = "double"
    ) -> Column:
        return F.aggregate(
            "folds", F.lit(0).cast(data_type), lambda acc, fold: acc + value_fn(fold)
        )

    weighted_score_sum = sum_over_folds(lambda fold: fold["score"] * fold["n_test"])
    squared_deviation_sum = sum_over_folds(
        lambda fold: (fold["score"] - F.col("centre")) ** 2
    )
    return (
        trials.withColumn(
            "folds", F.coalesce(F.filter("folds", is_valid_fold), F.array())
        )
        .withColumns(
            {
                "n_folds": F.size("folds"),
                "n_tested": sum_over_folds(lambda fold: fold["n_test"], "long"),
                "centre": F.try_divide(
                    sum_over_folds(lambda fold: fold["score"]), F.size("folds")
                ),
            }
        )
        .withColumns(
            {
                "mean_score": F.round(
                    F.try_divide(weighted_score_sum, "n_tested"), SCORE_DECIMALS
                ),
                "std_score": F.round(
                    F.sqrt(F.try_divide(squared_deviation_sum, "n_folds")),
                    SCORE_DECIMALS,
                ),
            }
        )
        .drop("folds", "centre")
    )


def select_top_candidates(trials: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` trials per run, ranked from 1 by mean score, with ties broken by lowest `trial_id`.

    Spark applies the limit to each input partition before the shuffle, so even a large run shuffles few rows.
    """
    rank_window = Window.partitionBy("run_id").orderBy(F.desc("mean_score"), "trial_id")
    return (
        summarize_folds(trials)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter((F.col("rank") <= top_n) & (F.col("n_folds") > 0))
        .select("run_id", "rank", "trial_id", "mean_score", "std_score", "params.*")
    )
