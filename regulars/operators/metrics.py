"""Exact binary classification metrics, overall or per group. A metric with a zero denominator is 0.

MLlib's evaluators are unsuitable: their "f1" averages over both classes, and their per-class F1 fails on a
fold that doesn't contain that class.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.values import safe_divide
from regulars.operators.columns import validate_names
from regulars.operators.running import add_cumulative_counts

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

# A custom metric: an aggregate over the label, prediction and probability columns, where higher is better.
Scorer = Callable[[Column, Column, Column], Column]


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return safe_divide(2 * tp, 2 * tp + fp + fn)


_COUNT_METRICS: dict[str, Callable[..., Column]] = {
    "precision": lambda tp, fp, fn, tn: safe_divide(tp, tp + fp),
    "recall": lambda tp, fp, fn, tn: safe_divide(tp, tp + fn),
    "f1": lambda tp, fp, fn, tn: _f1(tp, fp, fn),
    "accuracy": lambda tp, fp, fn, tn: safe_divide(tp + tn, tp + fp + fn + tn),
    "f1_macro": lambda tp, fp, fn, tn: (_f1(tp, fp, fn) + _f1(tn, fn, fp)) / 2,
    "f1_weighted": lambda tp, fp, fn, tn: safe_divide(
        _f1(tp, fp, fn) * (tp + fn) + _f1(tn, fn, fp) * (tn + fp), tp + fp + fn + tn
    ),
}


def confusion_counts() -> list[Column]:
    """Return the confusion matrix aggregates for rows with a binary `label` and `prediction`."""
    actual = F.col("label") == 1
    predicted = F.col("prediction") == 1
    conditions = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def net_hits(label: Column, prediction: Column, probability: Column) -> Column:
    """A cost-sensitive `Scorer`: true positives minus twice the false positives, divided by the user count."""
    return safe_divide(
        F.sum(prediction * F.when(label == 1, 1).otherwise(-2)), F.count("*")
    )


def scorer_column(scorer: Scorer) -> Column:
    return scorer(F.col("label"), F.col("prediction"), F.col("probability")).cast(
        "double"
    )


def apply_scorer(predictions: DataFrame, scorer: str | Scorer) -> DataFrame:
    """Return one row with `n_test`, the confusion counts and the `score` from a named metric or custom scorer."""
    if isinstance(scorer, str):
        return score_predictions(predictions, [scorer]).withColumnRenamed(
            scorer, "score"
        )
    return predictions.agg(
        F.count("*").alias("n_test"),
        *confusion_counts(),
        scorer_column(scorer).alias("score"),
    )


def count_metric(name: str) -> Column:
    """Compute a metric from the four confusion matrix columns; precision, recall and f1 refer to label 1."""
    return _COUNT_METRICS[name](*map(F.col, CONFUSION_COLUMNS))


def build_label_histogram(
    df: DataFrame, by: Sequence[str], score_col: str, is_positive: Column
) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct score, with their `_below` and `_total` sums."""
    counts = df.groupBy(*by, score_col).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    return add_cumulative_counts(counts, by, score_col, ["positives", "negatives"])


def _count_at_or_above(count_col: str) -> Column:
    return F.col(f"{count_col}_total") - F.col(f"{count_col}_below")


def roc_auc() -> Column:
    """Aggregate `build_label_histogram` rows into ROC AUC: the fraction of positive-negative pairs ranked correctly.

    Ties count as 0.5. The result is null unless both classes are present.
    """
    concordant_pairs = F.sum(
        F.col("positives") * (F.col("negatives_below") + F.col("negatives") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def average_precision() -> Column:
    """Aggregate `build_label_histogram` rows into the mean precision, using each positive's score as a threshold."""
    precision = _count_at_or_above("positives") / (
        _count_at_or_above("positives") + _count_at_or_above("negatives")
    )
    return F.try_divide(F.sum(F.col("positives") * precision), F.sum("positives"))


_RANK_METRICS = {"roc_auc": roc_auc, "average_precision": average_precision}

METRICS = (*_COUNT_METRICS, *_RANK_METRICS, "neg_log_loss")


def compute_threshold_metrics(
    df: DataFrame, score_col: str, is_positive: Column
) -> DataFrame:
    """Compute confusion counts and metrics at each distinct score, predicting 1 at or above that threshold."""
    return (
        build_label_histogram(df, [], score_col, is_positive)
        .select(
            F.col(score_col).alias("threshold"),
            _count_at_or_above("positives").alias("tp"),
            _count_at_or_above("negatives").alias("fp"),
            F.col("positives_below").alias("fn"),
            F.col("negatives_below").alias("tn"),
        )
        .withColumns(
            {
                name: count_metric(name)
                for name in ("precision", "recall", "f1", "accuracy")
            }
        )
    )


def compute_calibration_curve(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Return the lower bound, user count, mean probability and positive rate of each non-empty, equal-width bin."""
    bin_start = (
        F.least(F.floor(F.col("probability") * n_bins), F.lit(n_bins - 1)) / n_bins
    )
    return predictions.groupBy(bin_start.alias("from_probability")).agg(
        F.count("*").alias("n_users"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("adopted_share"),
    )


def score_predictions(
    predictions: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_test`, the confusion counts and the metrics per group of `(label, prediction, probability)` rows.

    Higher is better for every metric.
    """
    validate_names(metrics, METRICS, "metric")
    is_positive = F.col("label") == 1
    likelihood = F.when(is_positive, F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    log_likelihood = F.sum(F.log(F.greatest(likelihood, F.lit(1e-15)))).alias(
        "log_chance"
    )
    rank_aggs = [
        F.coalesce(build(), F.lit(0.0)).alias(name)
        for name, build in _RANK_METRICS.items()
        if name in metrics
    ]
    if rank_aggs:
        histogram = (
            predictions.groupBy(*by, "probability")
            .agg(*confusion_counts(), log_likelihood)
            .withColumns(
                {
                    "positives": F.col("tp") + F.col("fn"),
                    "negatives": F.col("fp") + F.col("tn"),
                }
            )
        )
        counts = (
            add_cumulative_counts(
                histogram, by, "probability", ["positives", "negatives"]
            )
            .groupBy(*by)
            .agg(
                *(
                    F.zeroifnull(F.sum(name)).alias(name)
                    for name in (*CONFUSION_COLUMNS, "log_chance")
                ),
                *rank_aggs,
            )
        )
    else:
        counts = predictions.groupBy(*by).agg(*confusion_counts(), log_likelihood)
    n_test = sum(map(F.col, CONFUSION_COLUMNS))
    derived_cols = {
        name: count_metric(name) for name in _COUNT_METRICS if name in metrics
    }
    derived_cols |= {
        "n_test": n_test,
        "neg_log_loss": safe_divide(F.col("log_chance"), n_test),
    }
    return counts.withColumns(derived_cols).select(
        *by, "n_test", *CONFUSION_COLUMNS, *metrics
    )
