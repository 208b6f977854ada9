"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from regulars.sources.batch_table import BatchTable
from regulars.sources.schemas import TABLE_SCHEMAS


def jan(day: float, hour: float = 12) -> datetime:
    """Return a timestamp in January 2024; days past 31 roll over into later months."""
    return datetime(2024, 1, 1) + timedelta(days=day - 1, hours=hour)


def _to_arrow_table(name: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[tuple | Mapping]) -> DataFrame:
    """Create an input DataFrame from tuples or dicts, filling omitted columns with null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def create_visits(
    spark: SparkSession, days_by_user: Mapping[int, Iterable[float]]
) -> DataFrame:
    rows = [
        (jan(day), user_id, 1) for user_id, days in days_by_user.items() for day in days
    ]
    return table(spark, "engagement", rows)


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple | Mapping]) -> str:
    """Write every input table as Parquet and return the directory; omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a data directory and return its (column, type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        return [
            (name, str(dtype)) for name, dtype, *_ in cursor.description
        ], cursor.fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return in_order(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    return dict(collect_rows(df, key_col, value_col))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, using floats only as tiebreakers because of rounding error."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [None if isinstance(value, float) else value for value in row]
        return tuple((value is not None, value) for value in (*exact_values, *row))

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 relative tolerance for floats."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else in_order(rows)
        for rows in (actual, expected)
    )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


class SimulatedInterruption(Exception):
    """Raised to simulate an interrupted job."""


def interrupt(*arguments, **keywords) -> None:
    raise SimulatedInterruption("stopped by the test")


def interrupt_before_commit(commit_number: int, action: Callable[[], object]) -> None:
    """Run `action` and interrupt it just before commit `commit_number` (1-based)."""
    original_commit = BatchTable.commit
    call_counter = count(1)

    def commit_or_interrupt(*arguments, **keywords) -> None:
        if next(call_counter) == commit_number:
            interrupt()
        original_commit(*arguments, **keywords)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(BatchTable, "commit", commit_or_interrupt)
        action()
