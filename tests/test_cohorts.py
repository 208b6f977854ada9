"""Tests for the adoption rule, using hand-computed cases and a brute-force reference implementation."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from regulars.operators import cohorts, rule_studies
from regulars.operators.rule import AdoptionRule
from regulars.plans import cohorts as jobs
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    jan,
    collect_rows,
    table,
    create_visits,
)


def brute_force_adoption(
    sessions: list[tuple[date, int | None]], rule: AdoptionRule
) -> tuple[str, date | None, int | None]:
    """Return one user's segment, adoption date and sessions needed to adopt by checking every window."""
    if rule.distinct_days:
        days = sorted({day for day, visited in sessions if visited and visited > 0})
        n_visits = len(days)
    else:
        days = sorted(day for day, visited in sessions if visited is not None)
        n_visits = sum(visited or 0 for _, visited in sessions)
    if n_visits < rule.min_visits:
        return "low", None, None
    for end in range(rule.min_visits, len(days) + 1):
        window = days[:end][-(rule.min_visits + (not rule.any_window)) :]
        elapsed_days = [
            window[0] + timedelta(n + 1) for n in range((window[-1] - window[0]).days)
        ]
        if (
            sum(day.weekday() < 5 or not rule.business_days for day in elapsed_days)
            <= rule.max_days
        ):
            return "adopted", window[-1], end
    return "sporadic", None, None


histories_strategy = st.lists(
    st.lists(
        st.tuples(st.integers(1, 40), st.sampled_from([1, 1, 1, 0, 2, None])),
        min_size=1,
        max_size=10,
    ),
    min_size=25,
    max_size=40,
)
rule_strategy = st.builds(
    AdoptionRule,
    st.integers(1, 5),
    st.integers(0, 9),
    st.booleans(),
    st.booleans(),
    st.booleans(),
)
# Skip shrinking, which would take hundreds of Spark jobs per failure.
hypothesis_settings = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def create_session_log(spark, histories: list[list[tuple]]):
    rows = [
        (jan(day), user_id, visited)
        for user_id, history in enumerate(histories)
        for day, visited in history
    ]
    return table(spark, "engagement", rows)


@hypothesis_settings
@given(histories_strategy, rule_strategy)
def test_user_activity_matches_brute_force(spark, histories, rule):
    activity_df = cohorts.user_activity(create_session_log(spark, histories), rule)
    expected = [
        (
            user_id,
            *brute_force_adoption(
                [(jan(day).date(), visited) for day, visited in history], rule
            ),
        )
        for user_id, history in enumerate(histories)
    ]
    assert_same_rows(
        activity_df.select("user_id", "segment", "adopted_on", "sessions_needed"),
        expected,
    )


@settings(hypothesis_settings, max_examples=5)
@given(histories_strategy, st.integers(1, 5))
def test_rolling_gap_sums_match_brute_force(spark, histories, window_size):
    expected = []
    for user_id, history in enumerate(histories):
        days = sorted(day for day, visited in history if visited is not None)
        gaps = [later - earlier for earlier, later in zip(days[:1] + days, days)]
        for seq, gap in enumerate(gaps, start=1):
            expected.append(
                (
                    user_id,
                    seq,
                    gap,
                    sum(gaps[seq - window_size : seq]) if seq >= window_size else None,
                )
            )
    sums_df = cohorts.rolling_gap_sums(
        create_session_log(spark, histories), min_visits=window_size
    )
    assert_same_rows(
        sums_df.select("user_id", "seq", "gap_days", "window_days"), expected
    )


def test_default_and_documented_rules_on_edge_cases(spark):
    cases = {
        1: ([1, 4, 8], "adopted", "adopted"),  # exactly seven days
        2: ([1, 5, 9], "sporadic", "sporadic"),
        3: (
            [1, 20, 21, 22],
            "sporadic",
            "adopted",
        ),  # three consecutive days after a long gap
        4: ([1, 20, 21, 22, 23], "adopted", "adopted"),
        5: ([10, 10.1, 10.2], "adopted", "low"),  # all on one day
        6: ([1, 2], "low", "low"),
        7: ([], None, "low"),
    }
    sessions_df = create_visits(
        spark, {user_id: days for user_id, (days, _, _) in cases.items()}
    )
    users_df = table(spark, "users", [(7,)])
    default_df = cohorts.adoption_scores(sessions_df)
    documented_df = cohorts.adoption_scores(
        sessions_df, AdoptionRule.documented(), users_df
    )
    assert collect_as_dict(default_df, "user_id", "segment") == {
        user_id: case[1] for user_id, case in cases.items() if case[1]
    }
    assert collect_as_dict(documented_df, "user_id", "segment") == {
        user_id: case[2] for user_id, case in cases.items()
    }


def test_business_day_rule_allows_weekend_adoption_date(spark):
    friday_to_sunday_df = create_visits(spark, {1: [19, 20, 21]})
    activity_df = cohorts.user_activity(
        friday_to_sunday_df, AdoptionRule(max_days=0, business_days=True)
    )
    assert collect_rows(activity_df, "adopted_on") == [(jan(21).date(),)]


def test_window_includes_zero_visits_and_excludes_nulls(spark):
    rows = [
        (jan(day), 1, visited)
        for day, visited in [(1, 1), (2, 0), (3, 0), (20, 1), (30, 1)]
    ]
    rows += [
        (jan(day), 2, visited) for day, visited in [(1, 1), (2, None), (3, 1), (20, 1)]
    ]
    rows += [(jan(1), 3, None), (jan(1), 4, 3), (jan(1), None, 9)]
    scores_df = cohorts.adoption_scores(table(spark, "engagement", rows))
    assert collect_as_dict(scores_df, "user_id", "segment") == {
        1: "adopted",
        2: "sporadic",
        3: "low",
        4: "sporadic",
    }


def test_cohorts_require_user_in_both_tables_unless_include_inactive(spark):
    users_df = table(spark, "users", [(1,), (2,), (3,)])
    sessions_df = create_visits(spark, {1: [1, 2, 3], 2: [1], 9: [1]})
    include_inactive_rule = AdoptionRule(include_inactive=True)
    assert collect_rows(cohorts.segmented_users(users_df, sessions_df), "user_id") == [
        (1,),
        (2,),
    ]
    low_cohort_df = cohorts.segmented_users(
        users_df, sessions_df, include_inactive_rule, cohorts=["low"]
    )
    assert collect_rows(low_cohort_df, "user_id", "adopted", "n_visits") == [
        (2, False, 1),
        (3, False, 0),
    ]


def test_rejects_invalid_arguments(spark):
    users_df = table(spark, "users", [])
    sessions_df = table(spark, "engagement", [])
    with pytest.raises(ValueError, match="unknown cohort: adoptd"):
        cohorts.segmented_users(users_df, sessions_df, cohorts=["adoptd"])
    with pytest.raises(ValueError, match="needs the users table"):
        cohorts.adoption_scores(sessions_df, AdoptionRule.documented())
    with pytest.raises(ValueError, match="min_visits"):
        AdoptionRule(min_visits=0)


def test_sweep_respects_base_rule_options(spark):
    sessions_df = create_visits(
        spark, {1: [1, 20, 21, 22], 2: [1, 1.1, 1.2], 3: [1, 9, 17]}
    )
    sweep_df = rule_studies.sweep_rule_parameters(
        sessions_df, [3], [7, 16], replace(AdoptionRule.documented(), max_days=0)
    )
    assert collect_rows(sweep_df) == [(3, 7, 1, 1, 1), (3, 16, 2, 0, 1)]


def test_output_is_partitioned_by_cohort_and_sorted_by_user_id(
    spark, small_dir, folder
):
    segmented_df = jobs.segmented_users(
        spark, small_dir, folder, cohorts=["adopted", "low"]
    )
    for cohort in ("adopted", "low"):
        files = sorted(
            spark.read.parquet(f"{folder}/cohorts/segment={cohort}").inputFiles()
        )
        user_ids = [
            (row.user_id,)
            for file in files
            for row in spark.read.parquet(file).collect()
        ]
        assert user_ids == collect_rows(
            segmented_df.filter(segmented_df.segment == cohort), "user_id"
        )
    assert collect_rows(segmented_df.select("segment").distinct()) == [
        ("adopted",),
        ("low",),
    ]
