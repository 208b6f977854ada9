"""Tests for reports on small datasets with manually calculated expected values."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from regulars.operators import (
    actions,
    columns,
    profiles,
    rule_studies,
    sessions,
    snapshots,
)
from regulars.plans import features, growth
from regulars.sources.tables import create_small_table
from regulars.sources.storage import Scratch
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    jan,
    collect_rows,
    table,
    create_visits,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def segmented(spark):
    adopted = [(1, 1, 30), (2, 1, 30), (4, 1, 30), (9, 0, 30)]
    rows = [
        *(("adopted", *row) for row in adopted),
        ("low", 2, 1, 7),
        *[("low", 2, 0, 7)] * 3,
    ]
    return create_small_table(
        spark,
        rows,
        "segment string, n_visits long, invited_by_user_id int, org_users long",
    )


def taken(spark, *rows: tuple):
    return table(
        spark,
        "product_actions",
        [(action_id, *row) for action_id, row in enumerate(rows)],
    )


def test_cohort_statistics(spark):
    stats = (
        profiles.cohort_describe(segmented(spark))
        .filter("feature = 'n_visits'")
        .drop("feature")
    )
    adopted = ("adopted", 4, 4.0, math.sqrt(38 / 3), 1.0, 1.75, 3.0, 5.25, 9.0)
    assert_same_rows(stats, [adopted, ("low", 4, 2.0, 0.0, 2.0, 2.0, 2.0, 2.0, 2.0)])


def test_profiles_and_chi_square_tests_use_only_binary_features(spark):
    expected = [
        ("adopted", "invited_by_user_id", 75.0),
        ("low", "invited_by_user_id", 25.0),
    ]
    assert collect_rows(profiles.segment_profile(segmented(spark))) == expected
    # All four contingency table cells have an expected count of 2 and an observed count that differs by 1.
    assert_same_rows(
        profiles.feature_segment_tests(segmented(spark)),
        [("invited_by_user_id", 8, 2.0, 1, 0.5)],
    )
    with_custom_flag = segmented(spark).withColumn(
        "large", (F.col("org_users") > 9).cast("int")
    )
    profile = profiles.segment_profile(with_custom_flag, ["large"])
    assert collect_as_dict(profile, "segment", "percent") == {"adopted": 100, "low": 0}


def test_segment_transitions(spark):
    transitions = rule_studies.segment_transitions(
        create_visits(spark, {1: [30, 31, 32], 2: [1, 15, 65], 3: [2]})
    )
    assert collect_rows(transitions) == [
        (JANUARY, "none", "low", 3),
        (FEBRUARY, "low", "adopted", 1),
        (FEBRUARY, "low", "low", 2),
        (MARCH, "adopted", "adopted", 1),
        (MARCH, "low", "low", 1),
        (MARCH, "low", "sporadic", 1),
    ]


def test_adoption_curve_right_censors_recent_accounts(spark, tmp_path):
    days = {1: [1, 2, 3], 2: [9, 10, 11], 3: [20]}
    visits = [(jan(day), user, 1) for user in days for day in days[user]]
    data_dir = write_tables(
        tmp_path,
        users=[(1, jan(1)), (2, jan(1)), (3, jan(1)), (4, jan(15))],
        engagement=visits,
    )
    # User 4's account is only five days old, so it is censored and leaves the risk set before day 10.
    assert_same_rows(
        growth.adoption_curve(spark, data_dir),
        [(False, 2, 4, 1, 0.25), (False, 10, 2, 1, 0.625)],
    )


def test_feature_snapshots_are_point_in_time_correct(spark):
    users = table(spark, "users", [(1, jan(28))])
    visits = create_visits(spark, {1: [30, 31, 32], None: [61]})
    assert_same_rows(
        snapshots.build_feature_snapshots(users, visits, gap_unit=timedelta(hours=6)),
        [
            (1, FEBRUARY, 2, 2.0, 2.0, 3, "low", 1),
            (1, MARCH, 3, 8 / 3, 114.0, 4, "adopted", 1),
        ],
    )
    with pytest.raises(ValueError, match="must be positive"):
        snapshots.build_feature_snapshots(users, visits, gap_unit=timedelta(0))


def test_feature_drift_for_binary_and_count_features(spark):
    baseline = create_small_table(spark, [(1, 0), (5, 0)], "n_visits long, flag int")
    drift = snapshots.compute_feature_drift(
        baseline, create_small_table(spark, [(1, 0), (5, 1)], baseline.schema)
    )
    psi = (1 / 2 - 5 / 6) * math.log(3 / 5) + (1 / 2 - 1 / 6) * math.log(3)
    unchanged_bins = [("n_visits", 1, 1, 1, 0.0), ("n_visits", 6, 1, 1, 0.0)]
    assert_same_rows(
        drift, [("flag", 0, 2, 1, psi), ("flag", 1, 0, 1, psi), *unchanged_bins]
    )


def test_session_gaps_support_custom_time_unit(spark):
    gaps = sessions.session_gaps(
        create_visits(spark, {1: [1, 1.25, 3]}), timedelta(minutes=90)
    )
    assert collect_rows(gaps, "seq", "gap") == [(1, 0.0), (2, 4.0), (3, 28.0)]


def test_funnel_and_paths_require_strictly_increasing_timestamps(spark):
    actions_df = taken(
        spark,
        *(
            (jan(1, hour), 1, name)
            for hour, name in [(1, "a"), (2, "x>y"), (3, " B "), (4, "a")]
        ),
        *((jan(1, hour), 2, name) for hour, name in [(1, "a"), (1, "b")]),
        *((jan(1, hour), 3, name) for hour, name in [(1, "b"), (2, "a"), (168, "b")]),
    )
    visits = create_visits(spark, {1: [1, 2, 3], 2: [1], 3: [1], 4: [1]})
    funnel = actions.usage_funnel(actions_df, visits, ["a", "b"]).drop("action_name")
    assert collect_rows(funnel) == [
        ("adopted", 1, 1, 100),
        ("adopted", 2, 1, 100),
        ("low", 1, 2, 100),
        ("low", 2, 1, 50),
    ]
    users = table(spark, "users", [(user, jan(1, 0)) for user in (1, 2, 3, 4)])
    paths = actions.frequent_action_paths(
        actions_df, users, visits, max_steps=3, support=0.25
    )
    first_user_only = [
        ("a>a", 2, 1, 1, 100),
        ("a>b", 2, 1, 1, 100),
        ("a>b>a", 3, 1, 1, 100),
    ]
    assert collect_rows(paths) == [*first_user_only, ("b>a", 2, 2, 1, 50)]


def test_frequent_paths_keep_rows_per_task_bounded_with_many_users(
    strained, monkeypatch
):
    rows_per_task, original_store = [], Scratch.store

    def store_and_record_sizes(self, *args):
        stored = original_store(self, *args)
        if "done" in stored.columns:
            rows_per_task.extend(
                n_rows
                for _, n_rows in stored.selectExpr("input_file_name()")
                .groupBy(1)
                .count()
                .collect()
            )
        return stored

    monkeypatch.setattr(Scratch, "store", store_and_record_sizes)
    names, user_ids = "abcdefgh", range(1, 101)
    hours = {user: 96 if user == 1 else 16 for user in user_ids}
    actions_df = taken(
        strained,
        *(
            (jan(1, hour), user, names[hour % 8])
            for user in user_ids
            for hour in range(hours[user])
        ),
    )
    users = table(strained, "users", [(user, jan(1, 0)) for user in user_ids])
    paths = actions.frequent_action_paths(
        actions_df,
        users,
        create_visits(strained, dict.fromkeys(user_ids, [1])),
        max_steps=2,
    )
    assert collect_rows(paths, "path", "n_users") == [
        (f"{first}>{second}", 100) for first in names for second in names
    ]
    assert max(rows_per_task) < 2000


def test_actions_match_latest_session_within_twelve_hours(spark):
    actions_df = taken(
        spark, *((jan(1, hour), 1, "search") for hour in (11, 12, 17.5, 30, 30.5))
    )
    matched = actions.session_actions(
        actions_df, create_visits(spark, {1: [1, 1.25], 2: [1]})
    )
    assert collect_rows(matched, "action_id", "session_ts", "seconds_in") == [
        (0, None, None),
        (1, jan(1, 12), 0),
        (2, jan(1, 12), 19_800),
        (3, jan(1, 18), 43_200),
        (4, None, None),
    ]


def test_custom_feature_steps_applies_steps_and_reports_failing_step(spark, tmp_path):
    data_dir = write_tables(tmp_path, users=[(0,), (4,)])
    halve_step = columns.derive("half", F.col("user_id") / 2)
    assert collect_rows(
        features.custom_feature_steps(spark, data_dir, steps=[halve_step]), "half"
    ) == [(0,), (2,)]
    with pytest.raises(
        columns.StepError, match=r"(?s)step 2 \(derive inverse\).*DIVIDE_BY_ZERO"
    ):
        steps = [
            halve_step,
            columns.derive("inverse", 1 / F.col("half")),
            columns.drop("name"),
        ]
        features.custom_feature_steps(spark, data_dir, steps=steps)
