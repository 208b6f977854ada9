"""Read Parquet tables from a data folder and create small DataFrames from Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from regulars.sources.schemas import TABLE_SCHEMAS, SchemaError, require_columns


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    extra_numeric_cols: Sequence[str] = (),
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or folder) and validate it against its declared schema.

    Undeclared columns are dropped, except for the numeric columns listed in `extra_numeric_cols`.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    schema = TABLE_SCHEMAS[name]
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    } - set(schema.names)
    if invalid_cols := [
        column for column in extra_numeric_cols if column not in numeric_cols
    ]:
        raise SchemaError(
            f"table {name}: no extra numeric column {', '.join(invalid_cols)}"
        )
    return require_columns(
        df,
        StructType([*schema, *(df.schema[column] for column in extra_numeric_cols)]),
        name,
    )


def read_history(
    spark: SparkSession, data_dir: str, extra_features: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Read the two inputs most jobs use: `users`, with any `extra_features`, and the `engagement` session log."""
    return read_table(spark, data_dir, "users", extra_features), read_table(
        spark, data_dir, "engagement"
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model scores, with a size known to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), names=schema.names), schema
    )
