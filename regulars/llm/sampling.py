"""Sample a bounded set of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.operators.skew import broadcast_join_if_small
from regulars.sources.storage import scratch_scope
from regulars.sources.tables import create_small_table


def sample_labels(
    labels: DataFrame, label_col: str, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample at most `max_rows` `(doc_id, label)` pairs by id hash and return them with a broadcast hint.

    Rows with a null id or label are dropped, and only one label is kept per id. A `balanced` sample has roughly the
    same number of rows per label, limited by the rows available for rare labels.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 11).cast(
        "double"
    )
    with scratch_scope(labels.sparkSession):
        if balanced:
            valid_labels, sort_key = broadcast_join_if_small(
                valid_labels, valid_labels.groupBy("label").count(), ["label"]
            ), sort_key * F.col("count")
        sample = (
            valid_labels.orderBy(sort_key, "doc_id", "label")
            .select("doc_id", "label")
            .limit(max_rows)
        )
        return F.broadcast(
            create_small_table(
                labels.sparkSession, dict(sample.collect()).items(), sample.schema
            )
        )
