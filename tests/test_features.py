"""Tests for feature engineering, column transformation steps and one-hot encoding."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from regulars.operators import categories, columns, features
from regulars.plans import features as jobs
from regulars.sources.schemas import SchemaError
from regulars.sources.storage import publish
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    jan,
    collect_rows,
    table,
    create_visits,
)


def to_epoch_seconds(ts: datetime) -> int:
    return int((ts - datetime(1970, 1, 1)).total_seconds())


def create_users_with_sources(spark, *sources: str | None):
    return table(
        spark,
        "users",
        [{"user_id": n, "creation_source": source} for n, source in enumerate(sources)],
    )


def test_tenure_floors_elapsed_time_to_days(spark):
    cases = [
        (jan(1, 23), to_epoch_seconds(jan(9, 0)), 7),
        (jan(10, 18), to_epoch_seconds(jan(10, 17)), -1),
        (jan(1).replace(microsecond=1), to_epoch_seconds(jan(2)), 0),
        (jan(1), 0, 0),
        (jan(1), None, 0),
        (None, to_epoch_seconds(jan(30)), 19752),
        (jan(1), -(2**63), (-(2**63) - to_epoch_seconds(jan(1))) // 86_400),
    ]
    rows = [
        {
            "user_id": user_id,
            "creation_time": created_at,
            "last_session_creation_time": last_session_at,
        }
        for user_id, (created_at, last_session_at, _) in enumerate(cases)
    ]
    tenure_by_user = collect_as_dict(
        features.account_features(table(spark, "users", rows)),
        "user_id",
        "usage_tenure",
    )
    assert list(tenure_by_user.values()) == [days for _, _, days in cases]


def test_mean_gap_uses_truncated_hours_and_all_rows(spark):
    users_df = table(spark, "users", [(1,), (2,), (3,), (4,)])
    rows = [
        (jan(1, 9.99), 1, 1),
        (jan(2, 10.01), 1, None),
        (jan(3, 9.5), 1, 1),
        (jan(1), 2, 1),
        (jan(1), 3, 2),
    ]
    result_df = features.user_features(
        users_df, table(spark, "engagement", rows), no_gap_hours=500
    )
    expected = [(1, 2, 16), (2, 1, 500), (3, 2, 0), (4, 0, 500)]
    assert collect_rows(result_df, "user_id", "n_visits", "intersession_mu") == expected


def test_extra_columns_and_new_sources_become_features(spark):
    users_df = create_users_with_sources(
        spark, "SIGNUP", "partner.site", None
    ).withColumn("seats", F.lit(None).cast("int"))
    result_df = features.user_features(
        users_df, create_visits(spark, {}), features.account_steps(sources=None)
    )
    assert collect_rows(
        result_df,
        "user_id",
        "seats",
        "creation_source_SIGNUP",
        "`creation_source_partner.site`",
    ) == [
        (0, 0, 1, 0),
        (1, 0, 0, 1),
        (2, 0, 0, 0),
    ]


def test_schema_error_identifies_table_and_columns(spark):
    users_df = table(spark, "users", [])
    sessions_df = table(spark, "engagement", [])
    with pytest.raises(
        SchemaError,
        match="users: email .* missing; org_id must be bigint but is string",
    ):
        features.user_features(
            users_df.drop("email").withColumn("org_id", F.lit("x")), sessions_df
        )
    with pytest.raises(SchemaError, match="engagement: ts"):
        features.user_features(users_df, sessions_df.drop("ts"))


def test_written_features_contain_no_pii(spark, small_dir, folder):
    jobs.user_features(spark, small_dir, folder)
    written_df = spark.read.parquet(f"{folder}/features")
    assert (
        len(written_df.columns) == 12
        and "string" not in dict(written_df.dtypes).values()
    )


def test_step_failing_at_runtime_leaves_no_output(spark, folder):
    steps = [
        *features.account_steps(),
        columns.derive("broken", F.lit(1) / F.col("user_id")),
    ]
    result_df = features.user_features(
        create_users_with_sources(spark, None, None).repartition(2),
        create_visits(spark, {}),
        steps,
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish(result_df, f"{folder}/features")
    assert not os.path.exists(folder) or os.listdir(folder) == []


def test_steps_run_in_order(spark):
    steps = [
        columns.rename({"org_id": "team"}),
        columns.fill_nulls(7, "team"),
        columns.group_size("team", "team_size"),
        columns.presence_flag("team"),
    ]
    users_df = table(
        spark,
        "users",
        [{"user_id": n, "org_id": org_id} for n, org_id in enumerate([None, 7, 0])],
    )
    result_df = columns.apply_steps(users_df, steps)
    assert collect_rows(result_df, "user_id", "team", "team_size") == [
        (0, 1, 2),
        (1, 1, 2),
        (2, 0, 1),
    ]


@pytest.mark.parametrize(
    ("step", "message"),
    [
        (
            lambda: columns.drop("name"),
            r"step 2 \(drop name\) failed: unknown column: name",
        ),
        (lambda: columns.derive("x", F.col("nmae")), r"step 2 \(derive x\)"),
        (
            lambda: columns.derive("x", F.lit(1) / F.col("user_id")),
            r"(?s)step 2 \(derive x\).*DIVIDE_BY_ZERO",
        ),
    ],
)
def test_step_error_identifies_failing_step(spark, step, message):
    with pytest.raises(columns.StepError, match=message):
        columns.apply_steps(
            create_users_with_sources(spark, None),
            [columns.drop("name"), step()],
            evaluate=True,
        )


def test_one_hot_categories_are_case_sensitive(spark):
    users_df = create_users_with_sources(spark, "a", "A", None).select(
        "user_id", "creation_source"
    )
    encoded_df = categories.one_hot_encode(users_df, ["creation_source"])
    assert encoded_df.columns == ["user_id", "creation_source_A", "creation_source_a_"]
    assert collect_rows(encoded_df) == [(0, 0, 1), (1, 1, 0), (2, 0, 0)]


def test_one_hot_rejects_cardinality_above_column_limit(spark):
    with pytest.raises(ValueError, match="one_hot_long"):
        categories.one_hot_encode(spark.range(categories.MAX_FLAG_COLUMNS + 1), ["id"])


def test_one_hot_long_inline_and_join_paths_match(strained):
    users_df = create_users_with_sources(
        strained, *"zyé a", "", None, "z", "\U0001f600", "￿"
    )
    inlined_df = categories.one_hot_long(
        users_df, "user_id", ["creation_source", "org_id"]
    )
    joined_df = categories.one_hot_long(
        users_df, "user_id", ["creation_source", "org_id"], max_inlined=2
    )
    assert_same_rows(joined_df, inlined_df)
    names = [
        name
        for _, name in collect_rows(inlined_df.select("position", "feature").distinct())
    ]
    assert len(names) == 8 and names == sorted(names, key=str.encode)
