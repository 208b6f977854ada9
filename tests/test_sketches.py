"""Tests that sketch estimates match the exact results within their error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from regulars.operators.sketches import estimate_active_users, find_heavy_users
from regulars.plans import sessions
from regulars.plans.cohorts_sql import ADOPTION_SCORES
from tests.support import assert_same_rows, collect_as_dict, collect_rows, run_sql

EXACT_ACTIVE_USERS = """
SELECT grain, if(grain = 'all', min(ts), any_value(start))::DATE, count(*), count(DISTINCT user_id)
FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
             unnest([date_trunc('day', ts), date_trunc('week', ts), date_trunc('month', ts), NULL]) AS start
      FROM engagement WHERE user_id IS NOT NULL AND visited > 0)
GROUP BY grain, start ORDER BY 1, 2"""

SORTED_GAPS = f"""
SELECT segment, list(gap ORDER BY gap)
FROM (SELECT user_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts))) / 3.6e9 AS gap
      FROM (SELECT DISTINCT user_id, ts FROM engagement WHERE visited > 0))
JOIN ({ADOPTION_SCORES}) USING (user_id) WHERE gap IS NOT NULL GROUP BY segment"""


def test_active_users_are_estimated_from_stored_sketches(spark, medium_dir, folder):
    estimates = collect_rows(sessions.approx_active_users(spark, medium_dir, folder))
    exact = run_sql(medium_dir, EXACT_ACTIVE_USERS)[1]
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])
        for actual, expected in zip(estimates, exact)
    )
    assert_same_rows(
        estimate_active_users(spark.read.parquet(f"{folder}/daily_sketches")), estimates
    )


def test_gap_quantiles_are_within_half_a_percentile(
    spark, strained, medium_dir, awkward_dir
):
    for session, data_dir in ((spark, medium_dir), (strained, awkward_dir)):
        gaps = dict(run_sql(data_dir, SORTED_GAPS)[1])
        estimates = collect_rows(sessions.approx_gap_quantiles(session, data_dir))
        assert len(estimates) == 5 * len(gaps)
        for segment, percentile, n, hours in estimates:
            low = max(1, math.floor((percentile - 0.5) * n / 100))
            high = math.ceil((percentile + 0.5) * n / 100)
            assert n == len(gaps[segment])
            assert (
                gaps[segment][low - 1] - 1e-9 <= hours <= gaps[segment][high - 1] + 1e-9
            )


@pytest.mark.parametrize("tasks_per_sketch", [2, 1000])
def test_finds_heavy_users_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch, tasks_per_sketch
):
    monkeypatch.setattr(
        "regulars.operators.sketches._TASKS_PER_SKETCH", tasks_per_sketch
    )
    n_rows, row_id = 600_000, F.col("id")
    user_id = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 3000 < 5, -2)  # exactly one row in 1,000
        .when(row_id % 3000 == 5, -3)  # one row in 3,000
        .otherwise(row_id)
    )
    heavy_users = find_heavy_users(
        spark.range(n_rows, numPartitions=7).select(user_id.alias("user_id"))
    )
    counts = collect_as_dict(heavy_users, "user_id", "approx_sessions")
    assert counts.keys() == {-1, -2}
    assert (
        abs(counts[-1] - 200_000) <= n_rows / 2000
        and abs(counts[-2] - 600) <= n_rows / 2000
    )
    assert set(collect_rows(heavy_users, "total_sessions")) == {(n_rows,)}
