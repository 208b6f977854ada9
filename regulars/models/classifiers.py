"""Class-balanced adoption classifiers, with a random forest as the default."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.values import named
from regulars.models.training import TrainingData
from regulars.sources.storage import staged
from regulars.sources.tables import create_small_table

# MLlib's maximum supported tree depth, used in place of "unlimited".
MAX_DEPTH = 30

_LOG_PREFIX = "_log_of_"
_FEATURES_PER_SPLIT = {"sqrt": math.sqrt, "log2": math.log2}


class Classifier(Protocol):
    """Interface for classifier configurations."""

    def stages(
        self, features: Sequence[str], seed: int
    ) -> list[Transformer | Estimator]:
        """Return pipeline stages that learn `label` from the features, using `weight` as the sample weight."""


class _ForestModel(RandomForestClassificationModel):
    # PySpark evaluates cached properties when listing a model's parameters, which wraps every tree of every new
    # forest at about 60 JVM calls each. During hyperparameter search, this costs as much as training.
    trees = property(RandomForestClassificationModel.trees.func)


class _ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


def _make_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. The defaults are the best found so far; `max_depth=None` means unlimited."""

    max_depth: int | None = None
    n_estimators: int = 33
    max_features: str = "sqrt"
    min_samples_leaf: int = 2
    criterion: str = "entropy"

    def stages(
        self, features: Sequence[str], seed: int
    ) -> list[Transformer | Estimator]:
        # Pass an explicit feature count because MLlib rounds "sqrt" and "log2" up.
        features_per_split = max(
            1, int(_FEATURES_PER_SPLIT[self.max_features](len(features)))
        )
        forest = _ForestClassifier(
            numTrees=self.n_estimators,
            maxDepth=MAX_DEPTH if self.max_depth is None else self.max_depth,
            featureSubsetStrategy=str(features_per_split),
            minInstancesPerNode=self.min_samples_leaf,
            impurity=self.criterion,
            weightCol="weight",
            cacheNodeIds=True,
            seed=seed,
        )
        return [_make_assembler(features), forest]


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted tree hyperparameters."""

    n_estimators: int = 15
    max_depth: int = 4
    learning_rate: float = 0.3

    def stages(
        self, features: Sequence[str], seed: int
    ) -> list[Transformer | Estimator]:
        gbt = GBTClassifier(
            maxIter=self.n_estimators,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            weightCol="weight",
            seed=seed,
        )
        return [_make_assembler(features), gbt]


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with a signed log transform, since visit counts span many orders of magnitude."""

    penalty: float = 1e-4
    max_iterations: int = 30

    def stages(
        self, features: Sequence[str], seed: int
    ) -> list[Transformer | Estimator]:
        escaped = [name.replace("`", "``") for name in features]
        columns = ", ".join(
            f"signum(`{name}`) * log1p(abs(`{name}`)) AS `{_LOG_PREFIX}{name}`"
            for name in escaped
        )
        return [
            SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
            _make_assembler([_LOG_PREFIX + name for name in features]),
            LogisticRegression(
                regParam=self.penalty, maxIter=self.max_iterations, weightCol="weight"
            ),
        ]


@dataclass(frozen=True)
class AdoptionModel:
    """A fitted pipeline that stores its feature list and selects its input columns by name from any DataFrame."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        data: TrainingData,
        classifier: Classifier = Forest(),
        hold_out: int | None = None,
        features: Sequence[str] | None = None,
    ) -> "AdoptionModel":
        stages = classifier.stages(features or data.features, data.seed)
        return cls(Pipeline(stages=stages).fit(data.weighted(hold_out)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdoptionModel":
        return cls(PipelineModel.read().session(spark).load(path))

    def save(self, spark: SparkSession, path: str) -> None:
        with staged(spark, path) as staging_path:
            self.pipeline.write().session(spark).save(staging_path)

    @property
    def features(self) -> list[str]:
        return [
            name.removeprefix(_LOG_PREFIX)
            for name in self.pipeline.stages[-2].getInputCols()
        ]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the positive-class `probability` and a `prediction` that is 1 when it exceeds 0.5."""
        probability = vector_to_array("probability")[1].alias("probability")
        return (
            self.pipeline.transform(df)
            .select(*map(named, df.columns), probability)
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
        )

    def importances(self) -> dict[str, float]:
        """Return impurity-based feature importances in descending order, breaking ties by name."""
        importances = zip(
            self.features,
            self.pipeline.stages[-1].featureImportances.toArray().tolist(),
        )
        return dict(sorted(importances, key=lambda pair: (-pair[1], pair[0])))

    def ranked_importances(self, spark: SparkSession) -> DataFrame:
        ranked = [
            (*pair, rank)
            for rank, pair in enumerate(self.importances().items(), start=1)
        ]
        return create_small_table(
            spark, ranked, "feature string, importance double, rank int"
        )
