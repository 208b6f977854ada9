"""Catalog of the tables in a folder of CSV exports, keyed by file name suffix."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from regulars.functions.csv_fields import DECIMAL, matches_fully, parse_value
from regulars.functions.values import deduplicate_column_names
from regulars.operators.skew import lookup_join
from regulars.sources import export_records as records
from regulars.sources.export_folder import UTF_8, ExportSource, open_exports
from regulars.sources.schemas import ENGAGEMENT_SCHEMA, USERS_SCHEMA
from regulars.sources.storage import materialize

DECLARED_SCHEMAS = {"users": USERS_SCHEMA, "engagement": ENGAGEMENT_SCHEMA}
MAX_INFERRED_COLUMNS = 2000

# A value's `kind` is a bitmask of its compatible types; a column's is the bitwise AND of its values' masks.
_INTEGER, _FLOAT, _TIMESTAMP = 1, 2, 4
_SPARK_TYPES = {
    "integer": LongType(),
    "float": DoubleType(),
    "timestamp": TimestampNTZType(),
}


def _infer_column_kinds(lines: DataFrame) -> DataFrame:
    """Return `(file_path, position, column_name, n_values, kind)` for each column in each file's header."""
    headers = records.parse_headers(lines)
    value, is_key = F.col("value"), F.col("at") == 0
    type_mask = (
        F.when(matches_fully(value, "-?[0-9]{1,18}"), _INTEGER | _FLOAT)
        .when(is_key & parse_value(value, TimestampNTZType()).isNotNull(), _TIMESTAMP)
        .when(matches_fully(value, DECIMAL), _FLOAT)
        .otherwise(0)
    )
    column_stats = (
        records.split_records(
            lines, headers.select("file_path", F.size("header").alias("width"))
        )
        .select(
            "file_path",
            F.posexplode(F.when(F.col("fits"), F.col("fields"))).alias("at", "value"),
        )
        .filter(value != "")
        .groupBy("file_path", "at")
        .agg(F.count("*").alias("n_values"), F.bit_and(type_mask).alias("kind"))
    )
    return (
        headers.select("file_path", F.posexplode("header").alias("at", "column_name"))
        .join(column_stats, ["file_path", "at"], "left")
        .select(
            "file_path",
            (F.col("at") + 1).alias("position"),
            "column_name",
            F.coalesce("n_values", F.lit(0)).alias("n_values"),
            "kind",
        )
    )


def _type_name(kind: Column) -> Column:
    return (
        F.when(kind.isNull(), "empty")
        .when(kind.bitwiseAND(_INTEGER) > 0, "integer")
        .when(kind == _FLOAT, "float")
        .when(kind == _TIMESTAMP, "timestamp")
        .otherwise("string")
    )


def _infer_schema(lines: DataFrame, name: str) -> StructType:
    grouping_key = F.when(F.col("position") > 1, F.col("column_name"))
    columns = (
        _infer_column_kinds(lines)
        .groupBy(grouping_key)
        .agg(
            F.min("position").alias("position"),
            F.min("column_name").alias("name"),
            _type_name(F.bit_and("kind")).alias("type"),
        )
        .orderBy("position", "name")
        .limit(MAX_INFERRED_COLUMNS + 1)
        .collect()
    )
    if not 0 < len(columns) <= MAX_INFERRED_COLUMNS:
        raise ValueError(
            f"the files of {name} have no header, or over {MAX_INFERRED_COLUMNS} columns"
        )
    names = deduplicate_column_names(
        (row.name for row in columns),
        reserved=records.build_parsed_schema(StructType()).names,
    )
    return StructType(
        [
            StructField(
                name,
                _SPARK_TYPES.get(row.type, StringType()),
                metadata={"header": row.name},
            )
            for name, row in zip(names, columns)
        ]
    )


class ExportCatalog(Mapping[str, DataFrame]):
    """A mapping from table name to its accepted rows. All files with the same suffix form one table.

    Tables in `schemas` are read with their declared schema, and all others with an inferred one.
    """

    def __init__(
        self,
        exports: ExportSource,
        schemas: Mapping[str, StructType] = DECLARED_SCHEMAS,
    ):
        self.exports, self._schemas = exports, schemas

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, encoding: str = UTF_8
    ) -> "ExportCatalog":
        return cls(open_exports(spark, folder, encoding))

    def _names(self) -> DataFrame:
        return (
            self.exports.versions()
            .select(records.table_name().alias("name"))
            .distinct()
        )

    def __iter__(self) -> Iterator[str]:
        return (row.name for row in self._names().orderBy("name").toLocalIterator())

    def __len__(self) -> int:
        return self._names().count()

    def __contains__(self, name: object) -> bool:
        return "_" not in str(name) and not self.exports.versions(str(name)).isEmpty()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        return records.select_accepted_rows(self.parse(name))

    def require(self, *names: str) -> "ExportCatalog":
        for name in names:
            if name not in self:
                raise FileNotFoundError(
                    f"the exports have no file named {name}.csv or *_{name}.csv"
                )
        return self

    def parse(self, name: str) -> DataFrame:
        """Parse a table and return both accepted and rejected lines; see `export_records.parse_table`."""
        lines = self.exports.lines(name)
        return records.parse_table(
            lines, self._schemas.get(name) or _infer_schema(lines, name)
        )

    def schema(self, name: str) -> StructType:
        """Return the declared schema, or infer the narrowest types that fit the values in all the table's files."""
        return self._schemas.get(name) or _infer_schema(self.exports.lines(name), name)

    def files(self) -> DataFrame:
        """Return each loaded file with its table name, header, and file-level and table-level data line counts."""
        lines = self.exports.lines()
        header = F.make_valid_utf8("line").alias("header")
        file_stats = materialize(
            lines.groupBy("file_path")
            .agg(F.count_if(records.is_data_line()).alias("data_lines"))
            .join(lines.filter(F.col("line_no") == 1), "file_path", "left")
            .select(
                "file_path",
                records.table_name().alias("table_name"),
                header,
                "data_lines",
            )
        )
        table_stats = file_stats.groupBy("table_name").agg(
            F.sum("data_lines").alias("table_lines")
        )
        return lookup_join(file_stats, table_stats, ["table_name"]).select(
            *file_stats.columns, "table_lines"
        )

    def column_types(self) -> DataFrame:
        """Infer the type of each column in each file.

        The inferred type is the first of empty, integer, float, timestamp and string that fits every value.
        Only the key column can be a timestamp. Lines that don't match their header are ignored.
        """
        column_kinds = _infer_column_kinds(self.exports.lines())
        return column_kinds.withColumn("inferred_type", _type_name(F.col("kind"))).drop(
            "kind"
        )
