"""Rescore users with a saved model as their sessions arrive."""

from pyspark.sql import DataFrame, SparkSession

from regulars.incremental.features import FeatureTable
from regulars.models.classifiers import AdoptionModel
from regulars.sources.batch_table import BatchTable
from regulars.sources.schemas import ENGAGEMENT_FEED_SCHEMA
from regulars.streaming.job import StreamJob


class LivePredictions(StreamJob):
    """Maintains the latest score for each account seen in the feed.

    Backfill historical data with `features.load` before the first run.
    """

    inputs = (ENGAGEMENT_FEED_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self._model = AdoptionModel.load(spark, model_path)
        self.features = FeatureTable(spark, folder)
        schema = "user_id long, n_visits long, intersession_mu double, probability double, prediction int"
        self.scores = BatchTable(spark, f"{folder}/scores", schema, key=["user_id"])

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        self.features.apply(feed=batch_df)
        changed_features = self.features.changed_after(max(self.scores.last_batch, 0))
        self.scores.commit(
            self._model.predict(changed_features), self.features.table.last_batch
        )

    def read(self) -> DataFrame:
        return self.scores.read()
