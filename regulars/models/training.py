"""Training data preparation: labels, class weights and cross-validation folds."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.values import named
from regulars.operators.cohorts import select_cohorts, user_activity
from regulars.operators.columns import validate_names
from regulars.operators.features import (
    account_features,
    feature_columns,
    visit_features,
)
from regulars.operators.rule import SEGMENTS, AdoptionRule
from regulars.sources.storage import Scratch

# Default limit on labelled rows per fit, which bounds both training time and model size.
MAX_TRAINING_ROWS = 500_000

_MAX_PARTITION_ROWS = 500_000


def build_training_table(
    segmented_users: DataFrame,
    cohorts: Sequence[str] = SEGMENTS,
    drop_features: Sequence[str] = (),
) -> DataFrame:
    """Return `user_id`, a 0/1 `label` and all features except `drop_features` for users in the given cohorts."""
    features = feature_columns(segmented_users)
    validate_names(drop_features, features, "feature")
    return select_cohorts(segmented_users, cohorts).select(
        "user_id",
        F.col("adopted").cast("int").alias("label"),
        *(named(name) for name in features if name not in drop_features),
    )


def labelled_accounts(
    users: DataFrame, sessions: DataFrame, rule: AdoptionRule = AdoptionRule()
) -> DataFrame:
    """Compute each account's features and `label` (null if it has no sessions) in one pass over the session log."""
    accounts = account_features(users)
    return accounts.join(user_activity(sessions, rule), "user_id", "left").select(
        *map(named, accounts.columns),
        *visit_features(),
        F.col("adopted").cast("int").alias("label"),
    )


def balanced_weight(n_users: int, n_adopted: int) -> Column:
    """Return the class weight `n_users / (2 * class_count)`, which gives both classes the same total weight."""
    class_count = F.when(F.col("label") == 1, float(n_adopted)).otherwise(
        float(n_users - n_adopted)
    )
    return F.try_divide(F.lit(n_users / 2), class_count)


def class_weights(table: DataFrame) -> DataFrame:
    """Return `(user_id, label, weight)` for each row of `build_training_table` output."""
    labels, counts = Scratch(table.sparkSession).store_measured(
        table.select("user_id", "label"),
        n_users=F.count("*"),
        n_adopted=F.count_if(F.col("label") == 1),
    )
    return labels.withColumn("weight", balanced_weight(**counts))


def assign_folds(df: DataFrame, n_folds: int = 5, seed: int = 0) -> DataFrame:
    """Add `fold` by hashing the seed and `user_id`, which keeps each user in one fold without a shuffle."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least 2 folds")
    user_hash = F.xxhash64(F.lit(seed).cast("long"), F.col("user_id").cast("long"))
    return df.withColumn("fold", F.pmod(user_hash, F.lit(n_folds)).cast("int"))


def repartition_deterministically(
    df: DataFrame, n_rows: int, many_fits: bool
) -> DataFrame:
    """Repartition and sort by user so that MLlib's position-based sampling is reproducible for a given seed.

    Every task sends statistics as large as the model, so the partition count grows with the square root of the row
    count until partitions reach `_MAX_PARTITION_ROWS`. With `many_fits`, fewer partitions are used because
    concurrent fits already keep the cores busy.
    """
    n_partitions = max(
        math.sqrt(n_rows / (25_000 if many_fits else 1_000)),
        n_rows / _MAX_PARTITION_ROWS,
    )
    repartitioned = df.repartition(math.ceil(n_partitions), "user_id")
    return repartitioned.sortWithinPartitions("user_id", *map(named, df.columns))


def sample_by_label(
    df: DataFrame, n_by_label: Sequence[int], max_rows: int, seed: int
) -> DataFrame:
    """Downsample to `max_rows` by taking the lowest hashes per label, allocating up to half to the minority class."""
    minority_label = int(n_by_label[1] < n_by_label[0])
    n_minority = min(n_by_label[minority_label], max_rows // 2)
    row_hash = F.xxhash64(
        F.lit(seed).cast("long"), F.lit("sample"), *map(named, df.columns)
    )

    def sample_class(label: int, n_samples: int) -> DataFrame:
        # Prefilter by hash, with a wide safety margin, to avoid sorting rows that won't be selected.
        fraction = (n_samples + 10 * math.sqrt(n_samples) + 50) / n_by_label[label]
        return (
            df.filter((F.col("label") == label) & (row_hash / 2.0**64 + 0.5 < fraction))
            .orderBy(row_hash)
            .limit(n_samples)
        )

    return sample_class(minority_label, n_minority).union(
        sample_class(1 - minority_label, max_rows - n_minority)
    )


@dataclass(frozen=True)
class TrainingData:
    """Labelled rows with a `fold` column, and the per-fold counts used to compute each split's class weights.

    Models are fitted on `sample` (all `rows`, unless they exceed the training row limit) and scored on all `rows`.
    """

    rows: DataFrame
    users_by_fold: tuple[int, ...]
    adopted_by_fold: tuple[int, ...]
    sample: DataFrame
    sampled_by_fold: tuple[int, ...]
    sampled_adopters_by_fold: tuple[int, ...]
    features: tuple[str, ...]
    seed: int
    fingerprint: int

    @property
    def folds(self) -> range:
        return range(len(self.users_by_fold))

    @property
    def n_users(self) -> int:
        return sum(self.users_by_fold)

    @property
    def n_adopted(self) -> int:
        return sum(self.adopted_by_fold)

    def sizes(self) -> dict[str, Column]:
        """Return `n_users` and `n_adopted` as literal columns for reports."""
        return {
            "n_users": F.lit(self.n_users).cast("long"),
            "n_adopted": F.lit(self.n_adopted).cast("long"),
        }

    def for_single_fit(self) -> "TrainingData":
        return replace(
            self,
            sample=repartition_deterministically(
                self.sample, sum(self.sampled_by_fold), many_fits=False
            ),
        )

    def held_out(self, fold: int) -> DataFrame:
        return self.rows.filter(F.col("fold") == fold)

    def weighted(self, hold_out: int | None = None) -> DataFrame:
        """Return the sample without the `hold_out` fold, adding a `weight` that balances the classes in those rows."""
        df = self.sample
        n_users = sum(self.sampled_by_fold)
        n_adopted = sum(self.sampled_adopters_by_fold)
        if hold_out is not None:
            df = df.filter(F.col("fold") != hold_out)
            n_users -= self.sampled_by_fold[hold_out]
            n_adopted -= self.sampled_adopters_by_fold[hold_out]
        if not n_users:
            raise ValueError(
                f"all training users fall into fold {hold_out}; none is left to train on"
            )
        # Declaring two classes saves MLlib a pass over the data, and applies even if a split contains only one.
        label = (
            F.col("label")
            .cast("double")
            .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
        )
        return df.select(
            label,
            balanced_weight(n_users, n_adopted).alias("weight"),
            *map(named, self.features),
        )


@contextmanager
def training_data(
    table: DataFrame,
    n_folds: int = 5,
    seed: int = 0,
    many_fits: bool = False,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Iterator[TrainingData]:
    """Prepare `build_training_table` output for fitting. Derived results must be stored before the context exits.

    `max_training_rows` applies only to fitting; counts, held-out scores and predictions cover every row.
    The cache is backed by a materialized table, so losing an executor never triggers a rescan of the session log.
    """
    features = tuple(feature_columns(table))
    if not features:
        raise ValueError("no feature is left to train on")
    if max_training_rows < 2:
        raise ValueError("max_training_rows must leave room for both labels")
    aggregates = {"fingerprint": F.bit_xor(F.xxhash64(*map(named, table.columns)))}
    for name, condition in (
        ("users_by_fold", F.lit(True)),
        ("adopted_by_fold", F.col("label") == 1),
    ):
        aggregates[name] = F.array(
            *(
                F.count_if(condition & (F.col("fold") == fold))
                for fold in range(n_folds)
            )
        )
    with Scratch(table.sparkSession) as scratch:
        materialized, stats = scratch.store_measured(
            assign_folds(table, n_folds, seed), **aggregates
        )
        user_counts = tuple(stats["users_by_fold"])
        adopter_counts = tuple(stats["adopted_by_fold"])
        if not 0 < sum(adopter_counts) < sum(user_counts):
            raise ValueError(
                f"training needs both labels, but {sum(adopter_counts)} of {sum(user_counts)} users have label 1"
            )
        sample, sample_stats = materialized, stats
        if sum(user_counts) > max_training_rows:
            downsampled = sample_by_label(
                materialized,
                (sum(user_counts) - sum(adopter_counts), sum(adopter_counts)),
                max_training_rows,
                seed,
            )
            sample, sample_stats = scratch.store_measured(downsampled, **aggregates)
        sample_counts = tuple(sample_stats["users_by_fold"]), tuple(
            sample_stats["adopted_by_fold"]
        )
        sample = repartition_deterministically(
            sample, sum(sample_counts[0]), many_fits
        ).persist()
        try:
            sample.count()
            yield TrainingData(
                materialized,
                user_counts,
                adopter_counts,
                sample,
                *sample_counts,
                features,
                seed,
                stats["fingerprint"],
            )
        finally:
            sample.unpersist()
