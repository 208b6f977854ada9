"""Resumable, cross-validated random search over random forest hyperparameters.

A run directory contains `candidates/` (hyperparameters and fold scores, written as each candidate finishes) and,
on completion, `leaderboard/`, `model/` and `importances/`. Rerunning computes only the missing outputs.
"""

import random
from collections import defaultdict
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regulars.models.classifiers import AdoptionModel, Forest
from regulars.models.concurrent import PARALLEL_FITS, run_concurrently
from regulars.models.training import MAX_TRAINING_ROWS, TrainingData, training_data
from regulars.operators.columns import validate_names
from regulars.operators.metrics import METRICS, Scorer, apply_scorer, scorer_column
from regulars.operators.trials import select_top_candidates
from regulars.sources import storage
from regulars.sources.schemas import FOREST_PARAMS_SCHEMA
from regulars.sources.tables import create_small_table

# Values to sample for each hyperparameter. MLlib has no minimum size for a node to be split, only one for
# its children, so `min_samples_split` isn't sampled and is null in reports.
SEARCH_SPACE = {
    "max_depth": (3, 5, 7, 9, None),
    "n_estimators": range(10, 100),
    "max_features": ("sqrt", "log2"),
    "min_samples_leaf": range(1, 10),
    "criterion": ("gini", "entropy"),
}

_FOLD_SCORE_SCHEMA = (
    "fold int, n_test long, tp long, fp long, fn long, tn long, score double"
)


@dataclass(frozen=True)
class SearchResult:
    """The best model, refitted on all folds, and the saved reports."""

    model: AdoptionModel
    settings: Forest
    mean_score: float
    leaderboard: DataFrame
    importances: DataFrame
    fold_scores: DataFrame


@dataclass(frozen=True)
class RandomSearch:
    """Random hyperparameter search that cross-validates candidates in parallel.

    `metric` is a name in `METRICS` or a `Scorer`. Each fit uses at most `max_training_rows` users; all are scored.
    """

    n_candidates: int = 1000
    n_folds: int = 5
    metric: str | Scorer = "f1"
    seed: int = 0
    parallelism: int = PARALLEL_FITS
    max_training_rows: int = MAX_TRAINING_ROWS

    def __post_init__(self) -> None:
        if isinstance(self.metric, str):
            validate_names([self.metric], METRICS, "metric")
        if self.n_candidates < 1:
            raise ValueError("a search needs at least one candidate")

    def candidates(self) -> dict[int, Forest]:
        """Sample hyperparameters for each `candidate_id`, starting at 1. Deterministic for a given seed."""
        choose = random.Random(self.seed).choice
        return {
            candidate_id: Forest(
                **{name: choose(values) for name, values in SEARCH_SPACE.items()}
            )
            for candidate_id in range(1, self.n_candidates + 1)
        }

    def cross_validate(
        self, table: DataFrame, run_dir: str, stop_after: int | None = None
    ) -> DataFrame:
        """Score the candidates missing from `run_dir`, at most `stop_after`, and return all stored fold scores."""
        with self._prepared(table) as data:
            return self._fold_scores(data, run_dir, stop_after).withColumns(
                data.sizes()
            )

    def run(self, table: DataFrame, run_dir: str) -> SearchResult:
        """Run or resume the search on `build_training_table` output, then refit and save the best model and reports."""
        spark = table.sparkSession
        with self._prepared(table) as data:
            scores = self._fold_scores(data, run_dir)
            leaderboard = storage.publish_if_absent(
                spark, f"{run_dir}/leaderboard", lambda: self._rank(scores, data)
            )
            best_candidate = leaderboard.filter(F.col("rank") == 1).first()
            best_params = self.candidates()[best_candidate.candidate_id]
            if storage.exists(spark, f"{run_dir}/model"):
                model = AdoptionModel.load(spark, f"{run_dir}/model")
            else:
                model = AdoptionModel.fit(data.for_single_fit(), best_params)
                model.save(spark, f"{run_dir}/model")
        run_metadata = {"mean_score": F.lit(best_candidate.mean_score), **data.sizes()}
        importances = storage.publish_if_absent(
            spark,
            f"{run_dir}/importances",
            lambda: model.ranked_importances(spark).withColumns(run_metadata),
        )
        return SearchResult(
            model,
            best_params,
            best_candidate.mean_score,
            leaderboard,
            importances,
            scores,
        )

    def _prepared(self, table: DataFrame) -> AbstractContextManager[TrainingData]:
        return training_data(
            table,
            self.n_folds,
            self.seed,
            many_fits=True,
            max_training_rows=self.max_training_rows,
        )

    def _fold_scores(
        self, data: TrainingData, run_dir: str, stop_after: int | None = None
    ) -> DataFrame:
        spark = data.rows.sparkSession
        candidates = self.candidates()
        candidates_dir = f"{run_dir}/candidates"
        settings = {
            name: value for name, value in asdict(self).items() if name != "parallelism"
        }
        if not isinstance(self.metric, str):
            settings["metric"] = str(scorer_column(self.metric))
        storage.register_run_settings(
            spark,
            run_dir,
            {**settings, "features": data.features, "data": data.fingerprint},
        )
        existing_partitions = set(storage.list_names(spark, candidates_dir))
        pending_ids = [
            candidate_id
            for candidate_id in candidates
            if f"candidate_id={candidate_id}" not in existing_partitions
        ][:stop_after]
        schema = StructType(
            [*FOREST_PARAMS_SCHEMA, *StructType.fromDDL(_FOLD_SCORE_SCHEMA)]
        )

        def score_trial(trial: tuple[int, int]) -> Row:
            candidate_id, fold = trial
            model = AdoptionModel.fit(data, candidates[candidate_id], hold_out=fold)
            return apply_scorer(
                model.predict(data.held_out(fold)), self.metric
            ).collect()[0]

        score_rows = defaultdict(list)
        for (candidate_id, fold), row in run_concurrently(
            spark, score_trial, product(pending_ids, data.folds), self.parallelism
        ):
            score_rows[candidate_id].append(
                (
                    *map(
                        asdict(candidates[candidate_id]).get, FOREST_PARAMS_SCHEMA.names
                    ),
                    fold,
                    *row,
                )
            )
            if len(score_rows[candidate_id]) == self.n_folds:
                storage.publish(
                    create_small_table(spark, score_rows.pop(candidate_id), schema),
                    f"{candidates_dir}/candidate_id={candidate_id}",
                )
        return storage.read_parquet(
            spark, candidates_dir, schema.add("candidate_id", "integer")
        )

    def _rank(self, scores: DataFrame, data: TrainingData) -> DataFrame:
        trials = scores.groupBy(
            F.lit(0).alias("run_id"),
            F.col("candidate_id").alias("trial_id"),
            F.struct(*FOREST_PARAMS_SCHEMA.names).alias("params"),
        ).agg(F.collect_list(F.struct("n_test", "score")).alias("folds"))
        return (
            select_top_candidates(trials)
            .drop("run_id")
            .withColumnRenamed("trial_id", "candidate_id")
            .withColumns({"n_candidates": F.lit(self.n_candidates), **data.sizes()})
        )
