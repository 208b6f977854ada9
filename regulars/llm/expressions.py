"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark doesn't eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an array's inclusive scan under an associative operation. Doubling takes n log n steps, not n²."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: F.when(i < stride, total).otherwise(
                combine(totals[i - stride], total)
            ),
        )

    exponents = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )
    return F.aggregate(
        F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
        values,
        scan_step,
    )


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id`, cast to a string, falls in `fold`; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
