"""Cluster users by usage, independently of the adoption rule."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.models.concurrent import run_concurrently
from regulars.models.training import repartition_deterministically
from regulars.operators.features import USAGE_FEATURES
from regulars.sources.storage import Scratch


def usage_clusters(
    segmented: DataFrame,
    n_clusters: int = 4,
    features: Sequence[str] = USAGE_FEATURES,
    n_starts: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return `(user_id, segment, cluster)` from the lowest-cost of `n_starts` k-means runs.

    Usage is heavy-tailed, so features are log-transformed and standardised. Negative values are clipped to 0 first.
    """
    spark = segmented.sparkSession
    log_features = [
        F.log1p(F.greatest(name, F.lit(0.0))).alias(name) for name in features
    ]
    materialized, stats = Scratch(spark).store_measured(
        segmented.select("user_id", "segment", *log_features),
        n_rows=F.count("*"),
        means=F.array(*map(F.avg, features)),
        spreads=F.array(
            *(
                F.when(F.min(name) < F.max(name), F.stddev_pop(name))
                for name in features
            )
        ),
    )
    if not stats["n_rows"]:
        return materialized.select("user_id", "segment", F.lit(0).alias("cluster"))
    scaled_features = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(features, stats["means"], stats["spreads"])
    ]
    vector_col = array_to_vector(F.array(*scaled_features)).alias("features")
    train_df = (
        repartition_deterministically(materialized, stats["n_rows"], many_fits=True)
        .select(vector_col)
        .persist()
    )
    try:
        estimators = [
            KMeans(k=n_clusters, seed=seed + i, predictionCol="cluster")
            for i in range(n_starts)
        ]
        models = dict(
            run_concurrently(
                spark, lambda i: estimators[i].fit(train_df), range(n_starts)
            )
        )
        best_model = models[
            min(range(n_starts), key=lambda i: models[i].summary.trainingCost)
        ]
    finally:
        train_df.unpersist()
    return best_model.transform(
        materialized.select("user_id", "segment", vector_col)
    ).drop("features")
