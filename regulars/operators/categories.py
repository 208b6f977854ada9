"""One-hot encoding into named flag columns. No category is dropped, and nulls encode as all zeros."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.values import deduplicate_column_names, named
from regulars.operators.columns import validate_names
from regulars.operators.running import add_running_aggregates, running_sum
from regulars.operators.skew import repeat_rows
from regulars.sources.storage import materialize

MAX_FLAG_COLUMNS = 1000


def _as_string(column: str) -> Column:
    return named(column).cast("string")


def _distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(_as_string(column).alias("category")).dropna().distinct()


def _try_collect_categories(
    df: DataFrame, column: str, max_categories: int
) -> list[str] | None:
    """Collect distinct non-null values in UTF-8 byte order, or return None if there are over `max_categories`."""
    rows = (
        _distinct_values(df, column)
        .orderBy("category")
        .limit(max_categories + 1)
        .collect()
    )
    return [row.category for row in rows] if len(rows) <= max_categories else None


def flag_names(column: str, categories: Sequence[str]) -> list[str]:
    return deduplicate_column_names(f"{column}_{category}" for category in categories)


def one_hot_encode(
    df: DataFrame,
    columns: Sequence[str],
    categories: Mapping[str, Sequence[str] | None] | None = None,
) -> DataFrame:
    """Replace each column with one flag per category, inferring the categories from the data if not given."""
    validate_names(columns, df.columns, "column")
    flags = []
    for column in columns:
        values = (categories or {}).get(column)
        if values is None:
            values = _try_collect_categories(df, column, MAX_FLAG_COLUMNS)
        if values is None:
            raise ValueError(
                f"{column} has over {MAX_FLAG_COLUMNS} categories; use one_hot_long"
            )
        flags += [
            _as_string(column).eqNullSafe(value).cast("int").alias(name)
            for value, name in zip(values, flag_names(column, values))
        ]
    return df.select(
        *(named(name) for name in df.columns if name not in columns), *flags
    )


def one_hot_long(
    df: DataFrame, key: str, columns: Sequence[str], max_inlined: int = MAX_FLAG_COLUMNS
) -> DataFrame:
    """One-hot encode columns of any cardinality into long format: `(key, position, feature, flag)`.

    `position` is the category's 1-based index among its column's values in UTF-8 byte order. Up to
    `max_inlined` categories are inlined as a literal to avoid shuffling `df`; larger sets use a join.
    """
    validate_names([key, *columns], df.columns, "column")

    def encode_column(column: str) -> DataFrame:
        values = df.select(key, _as_string(column).alias("_value"))
        categories = _try_collect_categories(df, column, max_inlined)
        if categories is not None:
            paired = values.select(
                "*",
                F.posexplode(F.lit(categories).cast("array<string>")).alias(
                    "_at", "category"
                ),
            )
        else:
            category_index = _index_categories(df, column)
            paired = repeat_rows(
                values.withColumn("_n", F.lit(category_index.count())), "_n", "_copy"
            ).join(category_index, F.col("_copy") - 1 == F.col("_at"))
        return paired.select(
            key,
            (F.col("_at") + 1).cast("int").alias("position"),
            F.concat(F.lit(f"{column}_"), "category").alias("feature"),
            F.col("_value").eqNullSafe(F.col("category")).cast("int").alias("flag"),
        )

    return reduce(DataFrame.unionByName, map(encode_column, columns))


def _index_categories(df: DataFrame, column: str) -> DataFrame:
    # Range partition boundaries are sampled, so materialize to give both passes the same partitioning.
    partitioned = materialize(
        _distinct_values(df, column)
        .repartitionByRange("category")
        .withColumn("_range", F.spark_partition_id())
    )
    return add_running_aggregates(
        partitioned, [], ["category"], {"_at": running_sum(F.lit(1))}, F.col("_range")
    )
