"""Schemas for all input tables. Timestamps are timezone-naive and interpreted as UTC."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ACCOUNT_FIELDS = dict(
    user_id=LongType(),
    creation_time=TimestampNTZType(),
    name=StringType(),
    email=StringType(),
    creation_source=StringType(),
    last_session_creation_time=LongType(),
    opted_in_to_mailing_list=IntegerType(),
    enabled_for_marketing_drip=IntegerType(),
    org_id=LongType(),
    invited_by_user_id=LongType(),
)
_SESSION_FIELDS = dict(ts=TimestampNTZType(), user_id=LongType(), visited=IntegerType())

USERS_SCHEMA = _build_struct(**_ACCOUNT_FIELDS)
ENGAGEMENT_SCHEMA = _build_struct(**_SESSION_FIELDS)
ENGAGEMENT_FEED_SCHEMA = _build_struct(
    record_id=LongType(), **_SESSION_FIELDS, received_at=TimestampNTZType()
)
USER_UPDATES_SCHEMA = _build_struct(
    update_id=LongType(),
    updated_at=TimestampNTZType(),
    is_deleted=BooleanType(),
    **_ACCOUNT_FIELDS,
)
PRODUCT_ACTIONS_SCHEMA = _build_struct(
    action_id=LongType(),
    ts=TimestampNTZType(),
    user_id=LongType(),
    action_name=StringType(),
    platform=StringType(),
)
EXPORT_LINES_SCHEMA = _build_struct(
    file_path=StringType(), line_no=LongType(), line=StringType()
)
FOREST_PARAMS_SCHEMA = _build_struct(
    max_depth=IntegerType(),
    n_estimators=IntegerType(),
    max_features=StringType(),
    min_samples_split=IntegerType(),
    min_samples_leaf=IntegerType(),
    criterion=StringType(),
)
SEARCH_TRIALS_SCHEMA = _build_struct(
    trial_id=LongType(),
    run_id=LongType(),
    params=FOREST_PARAMS_SCHEMA,
    folds=ArrayType(_build_struct(n_test=LongType(), score=DoubleType())),
)

TABLE_SCHEMAS = {
    "users": USERS_SCHEMA,
    "engagement": ENGAGEMENT_SCHEMA,
    "engagement_feed": ENGAGEMENT_FEED_SCHEMA,
    "user_updates": USER_UPDATES_SCHEMA,
    "product_actions": PRODUCT_ACTIONS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "search_trials": SEARCH_TRIALS_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate and select the schema's columns, reporting all mismatches in a single `SchemaError`."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"table {table_name}: " + "; ".join(errors))
    return df.select(*schema.names)
