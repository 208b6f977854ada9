"""Column helpers for flags, totals, ratios and text normalization."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks in names derived from data."""
    return F.col("`" + name.replace("`", "``") + "`")


def deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Append underscores to make column names unique under Spark's case-insensitive name resolution."""
    unique_names, seen = [], {"", *reserved}
    for name in names:
        while name.lower() in seen:
            name += "_"
        unique_names.append(name)
        seen.add(name.lower())
    return unique_names


def is_set(value: Column | str) -> Column:
    """Return false for null and 0, which both mark a missing value in id and epoch columns."""
    return F.zeroifnull(value) != 0


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(part: Column, whole: Column) -> Column:
    """Return `part / whole`, or 0 on division by zero, as is conventional for classification metrics."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `100 * part / whole`, or null on division by zero."""
    return F.try_divide((F.col(part) if isinstance(part, str) else part) * 100.0, whole)


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    trimmed = F.trim(text)
    # `lower` would also change non-ASCII letters. `translate` is slow, so it runs only where needed.
    lowercased = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(trimmed.rlike("[A-Z]"), lowercased).when(trimmed != "", trimmed)


def email_domain(email: Column | str) -> Column:
    """Extract the normalized domain after the last @, or return null if there is none."""
    return F.when(
        F.contains(email, F.lit("@")), normalize_text(F.substring_index(email, "@", -1))
    )
