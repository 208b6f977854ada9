"""Tests that incremental tables match a full rebuild after late, replayed or interrupted batches."""

from regulars.incremental.accounts import AccountTable
from regulars.incremental.daily_totals import DailyTotals, backfill
from regulars.incremental.features import FeatureTable
from regulars.incremental.segments import SegmentTable
from regulars.plans.cohorts_sql import ADOPTION_SCORES
from regulars.plans.refreshes_sql import (
    REFRESH_USER_FEATURES,
    UPSERT_USERS,
    FULL_SESSION_LOG,
)
from regulars.sources.tables import read_history
from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    assert_same_rows,
    jan,
    collect_rows,
    run_sql,
    interrupt_before_commit,
    table,
    create_visits,
)

ROWS = generate_edge_case_rows()


def split_into_two_batches(spark, name: str) -> list:
    """Split a table's randomly ordered rows into two batches with late rows and cross-batch duplicates."""
    midpoint = len(ROWS[name]) // 2
    return [
        table(spark, name, ROWS[name][:midpoint]),
        table(spark, name, ROWS[name][midpoint:]),
    ]


def run_sql_on_full_log(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(
        data_dir,
        f"WITH log AS ({FULL_SESSION_LOG}) FROM (WITH engagement AS (FROM log) FROM ({sql}))",
    )[1]


def test_account_upsert_handles_late_and_replayed_changes(spark, awkward_dir, folder):
    accounts, (first_batch, second_batch) = AccountTable(
        spark, folder
    ), split_into_two_batches(spark, "user_updates")
    accounts.load(read_history(spark, awkward_dir)[0])
    for batch in (first_batch, second_batch, first_batch):
        accounts.merge(batch)
    assert accounts.table.written_after(2).isEmpty()
    assert_same_rows(accounts.read(), run_sql(awkward_dir, UPSERT_USERS)[1])


def test_stale_update_does_not_restore_deleted_account(spark, folder):
    accounts = AccountTable(spark, folder)
    accounts.load(table(spark, "users", [(1,), (2,)]))
    accounts.merge(table(spark, "user_updates", [(1, jan(5), True, 1)]))
    accounts.merge(table(spark, "user_updates", [(2, jan(4), False, 1)]))
    assert collect_rows(accounts.read(), "user_id") == [(2,)]


def test_features_recover_from_interruption_and_ignore_replayed_batch(
    spark, awkward_dir, folder
):
    first_batch, second_batch = zip(
        split_into_two_batches(spark, "engagement_feed"),
        split_into_two_batches(spark, "user_updates"),
    )
    FeatureTable(spark, folder).load(*read_history(spark, awkward_dir))
    interrupt_before_commit(2, lambda: FeatureTable(spark, folder).apply(*first_batch))

    features = FeatureTable(spark, folder)
    features.apply(*first_batch)
    features.apply(*second_batch)
    last_batch_id = features.table.last_batch
    features.apply(*first_batch)
    assert features.table.written_after(last_batch_id).isEmpty()
    assert_same_rows(features.read(), run_sql(awkward_dir, REFRESH_USER_FEATURES)[1])


def test_segments_recover_from_interruption_between_commits(spark, awkward_dir, folder):
    segments, (first_batch, second_batch) = SegmentTable(
        spark, folder
    ), split_into_two_batches(spark, "engagement_feed")
    segments.load(read_history(spark, awkward_dir)[1])
    interrupt_before_commit(2, lambda: segments.apply(first_batch))
    interrupt_before_commit(3, lambda: segments.apply(second_batch))
    assert not segments.apply(second_batch).isEmpty()
    assert segments.apply(first_batch).isEmpty()
    assert_same_rows(segments.read(), run_sql_on_full_log(awkward_dir, ADOPTION_SCORES))


def test_late_session_can_revoke_adoption_and_rescores_only_affected_user(
    spark, folder
):
    segments = SegmentTable(spark, folder)
    segments.load(create_visits(spark, {1: [20, 21, 22], 2: [1]}))
    transitions_df = segments.apply(
        table(spark, "engagement_feed", [(7, jan(1), 1, 1, jan(40))])
    )
    assert collect_rows(transitions_df) == [(1, "adopted", "sporadic")]
    assert collect_rows(segments.scores.written_after(0), "user_id") == [(1,)]


def test_daily_totals_recover_from_interruption_between_commits(
    spark, awkward_dir, folder
):
    totals, (first_batch, second_batch) = DailyTotals(
        spark, folder
    ), split_into_two_batches(spark, "engagement_feed")
    totals.load(read_history(spark, awkward_dir)[1])
    interrupt_before_commit(2, lambda: totals.apply(first_batch))
    interrupt_before_commit(3, lambda: totals.apply(second_batch))
    assert 0 < backfill(totals, second_batch).count() < totals.read().count()
    assert backfill(totals, first_batch).isEmpty()
    rebuild_sql = """SELECT ts::DATE, count(*), sum(visited), count(DISTINCT user_id)
                 FROM engagement WHERE user_id IS NOT NULL AND visited > 0 GROUP BY ALL"""
    assert_same_rows(totals.read(), run_sql_on_full_log(awkward_dir, rebuild_sql))
