"""Parse CSV export lines into typed records, with a reason for every rejected line.

Files of the same table may have reordered, missing or extra columns. The first column is always the key,
regardless of its header. The other columns are matched by name against each file's own header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from regulars.functions.csv_fields import parse_value, split_fields
from regulars.functions.values import named
from regulars.operators.skew import broadcast_join_if_small

QUARANTINE_COLUMNS = ("file_path", "line_no", "table_name", "reason", "line")


def filter_export_lines(lines: DataFrame) -> DataFrame:
    """Keep only lines from top-level, non-hidden `.csv` files."""
    path = F.col("file_path")
    return lines.filter(
        path.endswith(".csv") & ~path.contains("/") & ~path.startswith(".")
    )


def table_name() -> Column:
    """Extract the table name from `file_path`: the part between the last underscore (if any) and `.csv`."""
    suffix = F.substring_index("file_path", "_", -1)
    return F.left(suffix, F.length(suffix) - len(".csv"))


def filter_table_lines(lines: DataFrame, name: str) -> DataFrame:
    path = F.col("file_path")
    return filter_export_lines(lines).filter(
        (path == f"{name}.csv") | path.endswith(f"_{name}.csv")
    )


def is_data_line() -> Column:
    return (F.col("line_no") != 1) & (F.col("line") != "")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line into `(file_path, header)`, skipping empty or unparseable headers."""
    first_lines = lines.filter((F.col("line_no") == 1) & (F.col("line") != ""))
    return first_lines.select(
        "file_path", split_fields(F.make_valid_utf8("line")).alias("header")
    ).dropna()


def split_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Split data lines into `fields` and left join `layouts` on `file_path`.

    The `fits` column is true when a line is valid UTF-8 and has exactly `width` fields.
    """
    records = lines.filter(is_data_line()).withColumn(
        "fields", split_fields(F.col("line"))
    )
    is_well_formed = F.coalesce(
        F.array_size("fields") == F.col("width"), F.lit(False)
    ) & F.is_valid_utf8("line")
    return broadcast_join_if_small(records, layouts, ["file_path"], "left").withColumn(
        "fits", is_well_formed
    )


def build_parsed_schema(schema: StructType) -> StructType:
    """Return the output schema of `parse_table`."""
    source_fields = StructType().add("file_path", "string").add("line_no", "long")
    validation_fields = (
        StructType()
        .add("reason", "string")
        .add("line", "string")
        .add("outcome", "string")
    )
    return StructType([*source_fields, *schema, *validation_fields])


def parse_table(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse and validate a table's data lines against `schema`, whose first column is the key.

    Valid lines have `outcome` "accepted" and populate the schema's columns. Invalid lines have `outcome`
    "rejected", the source `line`, and the first applicable `reason`: "encoding", "layout", "missing_key" or
    "bad_value". If a column's CSV header differs from its name, set it in the field metadata under "header".
    """
    non_key_headers = F.slice("header", 2, F.size("header"))
    expected_headers = [
        field.metadata.get("header", field.name) for field in schema[1:]
    ]
    positions = [
        F.nullifzero(F.array_position(non_key_headers, header)).cast("int")
        for header in expected_headers
    ]
    layouts = parse_headers(lines).select(
        "file_path",
        F.size("header").alias("width"),
        F.array(F.lit(0), *positions).alias("places"),
    )

    raw_fields = [F.get("fields", F.col("places")[i]) for i in range(len(schema))]
    text_cols = {
        f"_text_{i}": F.when(F.col("fits") & (field != ""), field)
        for i, field in enumerate(raw_fields)
    }
    value_cols = {
        f"_value_{i}": parse_value(F.col(f"_text_{i}"), field.dataType)
        for i, field in enumerate(schema)
    }
    malformed_reason = F.when(F.is_valid_utf8("line"), "layout").otherwise("encoding")
    reason = F.when(~F.col("fits"), malformed_reason).when(
        F.col("_text_0").isNull(), "missing_key"
    )
    for text_col, value_col, field in zip(text_cols, value_cols, schema):
        if not isinstance(field.dataType, StringType):
            reason = reason.when(
                F.col(text_col).isNotNull() & F.col(value_col).isNull(), "bad_value"
            )
    is_accepted = F.col("reason").isNull()
    record = F.struct(
        *(
            F.when(is_accepted, F.col(value_col)).alias(field.name)
            for value_col, field in zip(value_cols, schema)
        ),
        "reason",
        F.when(~is_accepted, F.make_valid_utf8("line")).alias("line"),
        F.when(is_accepted, "accepted").otherwise("rejected").alias("outcome"),
    )
    # The `inline` generator blocks predicate pushdown, which would otherwise parse each line multiple times.
    return (
        split_records(lines, layouts)
        .withColumns(text_cols)
        .withColumns(value_cols)
        .withColumn("reason", reason)
        .select("file_path", "line_no", F.inline(F.array(record)))
    )


def select_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted rows with `file_path`, `line_no` and the declared columns."""
    return parsed_df.filter(F.col("outcome") == "accepted").drop(
        "reason", "line", "outcome"
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file path, line number, table name and rejection reason."""
    rejected_df = parsed_df.filter(F.col("outcome") == "rejected")
    return rejected_df.withColumn("table_name", table_name()).select(
        *QUARANTINE_COLUMNS
    )


def deduplicate_by_key(accepted_df: DataFrame, key: str) -> DataFrame:
    """Keep the last row for each key, ordered by file name and then line number."""
    value_cols = [
        name
        for name in accepted_df.columns
        if name not in (key, "file_path", "line_no")
    ]
    latest = F.max_by(
        F.struct(*map(named, value_cols)), F.struct("file_path", "line_no")
    )
    return accepted_df.groupBy(key).agg(latest.alias("latest")).select(key, "latest.*")
