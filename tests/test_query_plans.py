"""Tests that physical plans scale to large tables."""

import re
import shutil

import pytest
from pyspark.sql import DataFrameWriter

from regulars.cli import JOBS
from regulars.models.search import RandomSearch
from regulars.operators import actions, cohorts, features, trials
from regulars.operators.rule import AdoptionRule
from regulars.plans._shared import publish_cohort_tables
from regulars.sources.tables import read_history, read_table
from tests.support import get_physical_plan


def count_shuffles(df) -> int:
    return len(
        re.findall(r"\bExchange (?:hash|range)partitioning", get_physical_plan(df))
    )


def test_features_aggregate_before_shuffle_and_read_no_pii(strained, small_dir):
    result = features.user_features(*read_history(strained, small_dir))
    assert count_shuffles(result) == 2
    assert "partial_count" in get_physical_plan(
        result
    ) and "Window" not in get_physical_plan(result)
    assert "email" not in get_physical_plan(
        result
    ) and "PushedFilters: [IsNotNull(user_id)]" in get_physical_plan(result)


def test_cohorts_scan_log_once_and_window_over_daily_aggregates(strained, small_dir):
    result = cohorts.segmented_users(*read_history(strained, small_dir))
    plan = get_physical_plan(result)
    assert count_shuffles(result) == 3 and plan.count("FileScan") == 2
    assert (
        plan.count("Window [") == 1
        and "partial_count" in plan[plan.index("Window [") :]
    )


@pytest.fixture
def log_scans(monkeypatch) -> list[str]:
    """Record each session log scan triggered by a Parquet write."""

    def record_scans_and_write(writer: DataFrameWriter, path: str) -> None:
        scans.extend(
            re.findall(
                r"FileScan parquet \[ts#\d+,user_id#\d+L,visited#",
                get_physical_plan(writer._df),
            )
        )
        original_write(writer, path)

    scans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
    return scans


def test_features_and_cohorts_are_published_from_one_scan(
    spark, small_dir, folder, log_scans
):
    publish_cohort_tables(*read_history(spark, small_dir), AdoptionRule(), folder)
    assert len(log_scans) == 1


def test_resumable_search_scans_log_once_and_rejects_changed_input(
    spark, small_dir, tmp_path, folder, log_scans
):
    for name in ("users.parquet", "engagement.parquet"):
        shutil.copyfile(f"{small_dir}/{name}", tmp_path / name)
    options = {"run_id": "a", "search": RandomSearch(n_candidates=2, n_folds=2)}
    JOBS["resumable_search"](spark, str(tmp_path), folder, **options)
    assert len(log_scans) == 1
    shutil.copyfile(
        f"{small_dir}/engagement_feed.parquet", tmp_path / "engagement.parquet"
    )
    with pytest.raises(ValueError, match="another input"):
        JOBS["resumable_search"](spark, str(tmp_path), folder, **options)


def test_multiple_rule_parameters_add_no_extra_shuffles(strained, small_dir):
    assert count_shuffles(JOBS["adoption_rule_sweep"](strained, small_dir)) == 2
    assert count_shuffles(JOBS["adoption_business_days"](strained, small_dir)) == 2


def test_action_deduplication_adds_no_extra_shuffle(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    (users, sessions), actions_df = read_history(session, small_dir), read_table(
        session, small_dir, "product_actions"
    )
    # One shuffle for the timeline and one for the few actions with a null user ID or timestamp.
    assert count_shuffles(actions.session_actions(actions_df, sessions)) == 2
    # Actions are shuffled once, and users are shuffled once for each of the two joins.
    assert count_shuffles(actions.with_early_action_counts(users, actions_df)) == 3


def test_top_candidates_are_selected_before_shuffle(strained, small_dir):
    plan = get_physical_plan(
        trials.select_top_candidates(read_table(strained, small_dir, "search_trials"))
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "session_gaps",
        "session_actions",
        "label_visits",
        "early_features",
        "segment_transitions",
        "rolling_active_users",
        "org_peer_features",
        "cohort_describe",
        "one_hot_sources",
    ],
)
def test_plan_has_no_cross_joins_collect_aggregates_or_python_udfs(
    strained, awkward_dir, name
):
    plan = get_physical_plan(JOBS[name](strained, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|collect_list|collect_set|Python|Pandas", plan
    )
