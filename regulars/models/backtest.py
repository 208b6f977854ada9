"""Walk-forward backtesting with periodic retraining and point-in-time correct predictions."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.models.classifiers import AdoptionModel, Forest
from regulars.models.concurrent import run_concurrently
from regulars.models.training import MAX_TRAINING_ROWS, training_data
from regulars.operators.rule import ADOPTED
from regulars.operators.snapshots import SNAPSHOT_FEATURES
from regulars.sources.storage import materialize

BACKTEST_FOREST = Forest(max_depth=6, n_estimators=30, min_samples_leaf=5)

# Fill value for a null mean gap. It is below every real gap, so a single tree split can isolate these users.
_NO_GAP_SENTINEL = -1.0


def backtest(
    snapshots: DataFrame,
    retrain_dates: Sequence[date],
    forest: Forest = BACKTEST_FOREST,
    seed: int = 0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score each snapshot of a not-yet-adopted user with the latest model available on the snapshot date.

    `snapshots` is the output of `build_feature_snapshots`. Each model is trained only on months that had ended by
    its `trained_on` date.
    """
    dates = sorted(set(retrain_dates))
    if not dates:
        raise ValueError("a backtest needs at least one retraining date")
    not_adopted = snapshots.filter(F.col("segment") != ADOPTED).fillna(
        _NO_GAP_SENTINEL, ["mean_gap"]
    )
    latest_cutoff = F.coalesce(
        *(F.when(F.col("as_of") >= cutoff, F.lit(cutoff)) for cutoff in reversed(dates))
    )
    df = materialize(
        not_adopted.withColumn("trained_on", latest_cutoff), partition_by=["trained_on"]
    )

    def fit_and_predict(cutoff: date) -> DataFrame:
        train_df = df.filter(F.add_months("as_of", 1) <= cutoff).select(
            "user_id", "label", *SNAPSHOT_FEATURES
        )
        with training_data(
            train_df, seed=seed, many_fits=True, max_training_rows=max_training_rows
        ) as data:
            return AdoptionModel.fit(data, forest).predict(
                df.filter(F.col("trained_on") == cutoff)
            )

    predictions = reduce(
        DataFrame.unionByName,
        dict(run_concurrently(df.sparkSession, fit_and_predict, dates)).values(),
    )
    return predictions.select(
        "user_id", "as_of", "trained_on", "label", "probability", "prediction"
    )
