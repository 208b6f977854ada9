"""Data quality checks for input issues that silently affect features or cohorts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.times import epoch_seconds
from regulars.functions.values import is_set, total
from regulars.operators.features import MARKETING_FLAGS, SIGNUP_SOURCES
from regulars.operators.sessions import compute_user_totals
from regulars.operators.skew import HotKeys
from regulars.sources.schemas import ENGAGEMENT_SCHEMA, USERS_SCHEMA, require_columns


def _is_null_or_not_in(column: str, allowed_values: tuple) -> Column:
    return F.col(column).isNull() | ~F.col(column).isin(*allowed_values)


def _build_audit_report(
    df: DataFrame, table_name: str, failure_counts: Mapping[str, Column], n_rows: Column
) -> DataFrame:
    return (
        df.agg(
            n_rows.alias("n_rows"),
            *(count.alias(name) for name, count in failure_counts.items())
        )
        .unpivot("n_rows", list(failure_counts), "check_name", "n_failed")
        .select(
            "check_name", F.lit(table_name).alias("table_name"), "n_failed", "n_rows"
        )
    )


def audit_users(users: DataFrame) -> DataFrame:
    """Run data quality checks on the users table."""
    inviter_id = F.col("invited_by_user_id")
    unknown_inviter_count = (
        users.filter(is_set(inviter_id))
        .groupBy(inviter_id.alias("user_id"))
        .count()
        .join(users, "user_id", "left_anti")
        .agg(total("count"))
    )
    failure_conditions = {
        "null_creation_time": F.col("creation_time").isNull(),
        "unknown_source": _is_null_or_not_in("creation_source", SIGNUP_SOURCES),
        "odd_flag": F.greatest(
            *(_is_null_or_not_in(flag, (0, 1)) for flag in MARKETING_FLAGS)
        ),
        "negative_tenure": F.nullifzero("last_session_creation_time")
        < epoch_seconds("creation_time"),
        "self_invited": is_set(inviter_id) & (inviter_id == F.col("user_id")),
    }
    failure_counts = {
        name: F.count_if(condition) for name, condition in failure_conditions.items()
    }
    return _build_audit_report(
        users,
        "users",
        failure_counts | {"unknown_inviter": unknown_inviter_count.scalar()},
        F.count("*"),
    )


def audit_sessions(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Run data quality checks on the session log."""
    accounts = users.select(
        "user_id", "creation_time", F.lit(True).alias("has_account")
    )
    hot_keys = HotKeys.find(sessions, "user_id")

    def count_duplicates_with_window(df: DataFrame) -> DataFrame:
        # The join reuses the shuffle and sort needed to detect duplicates.
        user_window = Window.partitionBy("user_id").orderBy("ts", "visited")
        same_ts, same_visited = (
            F.lag(name).over(user_window).eqNullSafe(F.col(name))
            for name in ("ts", "visited")
        )
        row_counts = df.withColumns(
            {"copies": F.lit(1), "repeats": (same_ts & same_visited).cast("int")}
        )
        return row_counts.join(accounts, "user_id", "left")

    def count_duplicates_with_aggregate(df: DataFrame) -> DataFrame:
        row_counts = df.groupBy(*df.columns).agg(
            F.count("*").alias("copies"), (F.count("*") - 1).alias("repeats")
        )
        return row_counts.join(hot_keys.broadcast(accounts), "user_id", "left")

    failure_conditions = {
        "null_user": F.col("user_id").isNull(),
        "unknown_user": F.col("user_id").isNotNull() & F.col("has_account").isNull(),
        "odd_visited": _is_null_or_not_in("visited", (1,)),
        "before_signup": F.col("ts") < F.col("creation_time"),
    }
    failure_counts = {
        name: total(F.when(condition, F.col("copies")))
        for name, condition in failure_conditions.items()
    }
    failure_counts["repeated_row"] = total("repeats")
    return _build_audit_report(
        hot_keys.route(
            sessions, count_duplicates_with_window, count_duplicates_with_aggregate
        ),
        "engagement",
        failure_counts,
        total("copies"),
    )


def input_audit(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return `(check_name, table_name, n_failed, n_rows)` for every check. An input row may fail several checks."""
    users = require_columns(users, USERS_SCHEMA, "users")
    sessions = require_columns(sessions, ENGAGEMENT_SCHEMA, "engagement")
    return audit_users(users).unionByName(audit_sessions(users, sessions))


def find_last_session_mismatches(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return users whose recorded last login, used to compute tenure, differs from their latest session in the log."""
    accounts = users.select(
        "user_id",
        F.nullifzero("last_session_creation_time").alias("recorded_epoch"),
        F.lit(True).alias("has_account"),
    )
    latest_sessions = compute_user_totals(sessions).select(
        "user_id", F.floor(epoch_seconds("last_ts")).cast("long").alias("logged_epoch")
    )
    recorded_epoch = F.col("recorded_epoch")
    logged_epoch = F.col("logged_epoch")
    issue = (
        F.when(F.col("has_account").isNull(), "no_account")
        .when(recorded_epoch.isNull(), "not_recorded")
        .when(logged_epoch.isNull(), "not_logged")
        .when(recorded_epoch < logged_epoch, "record_behind")
        .otherwise("record_ahead")
    )
    return (
        accounts.join(latest_sessions, "user_id", "full")
        .filter(~recorded_epoch.eqNullSafe(logged_epoch))
        .select("user_id", issue.alias("issue"), recorded_epoch, logged_epoch)
    )
