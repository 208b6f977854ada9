"""Strict parsing of CSV lines and field values.

Spark's CSV reader repairs unclosed quotes, binds columns by position and accepts "+1" or "2024-1-1". Exports
are validated more strictly, so that malformed records are quarantined instead of silently misparsed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# A quoted or unquoted field (RFC 4180). Possessive quantifiers avoid a JVM stack overflow on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

INTEGER = r"-?[0-9]+"
DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of strings, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        matches_fully(line, f"{_FIELD}(?:,{_FIELD})*+"),
        F.transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, or return null if it does not match that type's required format."""
    if isinstance(data_type, StringType):
        return text
    for type_class, pattern in (
        (IntegralType, INTEGER),
        (FractionalType, DECIMAL),
        (TimestampNTZType, TIMESTAMP),
    ):
        if isinstance(data_type, type_class):
            return F.when(matches_fully(text, pattern), text.try_cast(data_type))
    raise TypeError(f"exports can't hold values of type {data_type.simpleString()}")
