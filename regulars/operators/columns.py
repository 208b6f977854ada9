"""Composable column transformations for building feature pipelines from raw tables."""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.values import is_set
from regulars.operators.skew import lookup_join
from regulars.sources.storage import materialize


@dataclass(frozen=True)
class Step:
    """A named DataFrame transformation."""

    name: str
    transform: Callable[[DataFrame], DataFrame]


class StepError(RuntimeError):
    """Raised when a pipeline step fails, with the original exception chained as its cause."""


@contextmanager
def _wrap_step_errors(number: int, step: Step) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StepError(f"step {number} ({step.name}) failed: {error}") from error


def apply_steps(
    df: DataFrame, steps: Iterable[Step], evaluate: bool = False
) -> DataFrame:
    """Apply the steps in sequence, raising a `StepError` that identifies any failing step.

    Column and type errors fail immediately. Data errors only surface at execution, which `evaluate` forces by
    materializing the result. Only if that fails are the steps executed one by one to locate the error.
    """
    results = []
    for number, step in enumerate(steps, start=1):
        with _wrap_step_errors(number, step):
            df = df.transform(step.transform)
        results.append((number, step, df))
    if not evaluate:
        return df
    try:
        return materialize(df)
    except Exception:
        for number, step, result in results:
            with _wrap_step_errors(number, step):
                result.write.format("noop").mode("append").save()
        raise


def validate_names(
    names: Iterable[str], valid_names: Collection[str], kind: str
) -> None:
    """Raise `ValueError` for unknown names, which Spark's `drop`, `fillna` and `isin` would silently ignore."""
    unknown = [name for name in names if name not in valid_names]
    if unknown:
        raise ValueError(
            f"unknown {kind}: {', '.join(unknown)}; choose from {', '.join(valid_names)}"
        )


def _make_column_step(
    operation: str,
    columns: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> Step:
    def validate_and_transform(df: DataFrame) -> DataFrame:
        validate_names(columns, df.columns, "column")
        return transform(df)

    return Step(f"{operation} {', '.join(columns)}", validate_and_transform)


def derive(name: str, expression: Column) -> Step:
    """Add or replace a column."""
    return Step(f"derive {name}", lambda df: df.withColumn(name, expression))


def drop(*columns: str) -> Step:
    return _make_column_step("drop", columns, lambda df: df.drop(*columns))


def rename(new_names: Mapping[str, str]) -> Step:
    return _make_column_step(
        "rename", new_names, lambda df: df.withColumnsRenamed(dict(new_names))
    )


def fill_nulls(value: bool | int | float | str, *columns: str) -> Step:
    """Fill nulls in the given columns, defaulting to all columns that match the value's type."""
    return _make_column_step(
        "fill nulls of", columns, lambda df: df.fillna(value, list(columns) or None)
    )


def presence_flag(column: str) -> Step:
    """Replace a column with 0 where it is null or 0, and with 1 elsewhere."""
    return _make_column_step(
        "flag", [column], lambda df: df.withColumn(column, is_set(column).cast("int"))
    )


def group_size(key: str, name: str) -> Step:
    """Add a column with the row count for each key, or 0 where the key is null."""

    def add_group_size(df: DataFrame) -> DataFrame:
        counts = (
            df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(name))
        )
        return lookup_join(df, counts, [key], "left").select(
            *df.columns, F.zeroifnull(name).alias(name)
        )

    return _make_column_step("count rows by", [key], add_group_size)
