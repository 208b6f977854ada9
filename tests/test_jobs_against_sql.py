"""Tests that every job with a reference SQL query returns the same rows and schema as that query."""

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from regulars.cli import JOBS
from tests.support import assert_same_rows, collect_rows, run_sql

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "HUGEINT": "bigint",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def _get_reference_sql(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


REFERENCE_SQL = {name: sql for name in JOBS if (sql := _get_reference_sql(name))}


@pytest.fixture(scope="module")
def results(
    request, spark, strained, small_dir, awkward_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since query planning dominates runtime on small tables."""
    job_args_by_dataset = {
        "sample": (spark, small_dir),
        "awkward": (strained, awkward_dir),
    }

    def run_job(name: str, tables: str) -> tuple[list[tuple[str, str]], list[tuple]]:
        result_df = JOBS[name](*job_args_by_dataset[tables])
        return result_df.dtypes, collect_rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(results, small_dir, awkward_dir, name, tables):
    expected_columns, expected_rows = run_sql(
        small_dir if tables == "sample" else awkward_dir, REFERENCE_SQL[name]
    )
    columns, rows = results[name, tables].result()
    assert expected_rows, "the tables give this job nothing to do"
    assert columns == [
        (column, SPARK_TYPES[duckdb_type]) for column, duckdb_type in expected_columns
    ]
    assert_same_rows(rows, expected_rows)
