"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from regulars.sources.schemas import SchemaError

# Columns required by every job that reads a table. Some jobs also use `lang`, `source`, `quality` or `toxic`.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "labels": ("doc_id",),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet` (a file or directory) and check for the required columns."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]:
        raise SchemaError(f"table {name} lacks {', '.join(missing)}")
    return df
