"""Test collision-counting LSH search against exact nearest neighbours."""

import math

import numpy as np
import pytest

from regulars.llm import jobs
from regulars.llm.jobs_sql import EXACT_NEIGHBOURS
from regulars.llm.neighbours import CollisionHashing, ShardIndex, nearest_neighbours
from regulars.sources.tables import create_small_table
from tests.llm.corpus import run_sql
from tests.support import assert_same_rows, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, shard int, score int"


def vectors(spark, rows):
    return create_small_table(spark, [(*row, 0, 0) for row in rows], VECTORS_SCHEMA)


@pytest.mark.parametrize("scale", [1e-20, 1, 1e20])
def test_recall_is_high_with_few_verified_candidates(scale):
    points = scale * np.random.default_rng(0).normal(size=(6000, 48))
    ids = np.arange(len(points))
    searches = ShardIndex(ids, points, CollisionHashing()).search(
        ids[:40], points[:40], 10
    )
    exact = [
        np.argsort(np.linalg.norm(points - point, axis=1))[1:11]
        for point in points[:40]
    ]
    assert (
        np.mean(
            [
                np.isin(exact_ids, search.ids)
                for exact_ids, search in zip(exact, searches)
            ]
        )
        >= 0.97
    )
    assert np.mean([~search.unverified for search in searches]) < 0.1


def test_search_covers_all_shards_and_query_blocks(strained):
    rng = np.random.default_rng(1)
    points = 10 * rng.normal(size=(12, 16))[rng.integers(12, size=900)] + rng.normal(
        size=(900, 16)
    )
    df = vectors(strained, enumerate(points.tolist()))
    result = nearest_neighbours(
        df, df.filter("vec_id % 30 = 0"), 5, shard_rows=200, block_queries=8
    )
    exact = {
        (q, v)
        for q in range(0, 900, 30)
        for v in np.argsort(np.linalg.norm(points - points[q], axis=1))[1:6]
    }
    pairs = collect_rows(result, "query_id", "vec_id")
    assert len(set(pairs)) == len(pairs) == 150 and len(exact & set(pairs)) >= 147


def test_handles_edge_case_rows_and_ties(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [4.0, 4.0]),
        (6, [1.0, 0.0, 0.0]),
    ]
    df = vectors(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_embeddings, start=10)],
    )
    result = nearest_neighbours(
        df, df.filter("vec_id IS NULL OR vec_id NOT IN (3, 4, 5)")
    )
    assert_same_rows(result, [(0, 1, 3, 0.0), (0, 2, 5, 0.0), (0, 3, 4, 5.0)])
    assert (
        nearest_neighbours(df.limit(0), df).isEmpty()
        and nearest_neighbours(df, df.limit(0)).isEmpty()
    )


def test_job_approximates_exact_neighbours_on_sample_embeddings(spark, medium_dir):
    result = jobs.nearest_neighbours(spark, medium_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = {
        (query_id, vec_id): score for query_id, _, vec_id, score in result.collect()
    }
    exact = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in run_sql(medium_dir, EXACT_NEIGHBOURS)
    }
    common_pairs = sorted(actual.keys() & exact.keys())
    assert len(actual) == len(exact) and len(common_pairs) >= 0.95 * len(exact)
    assert [actual[pair] for pair in common_pairs] == pytest.approx(
        [exact[pair] for pair in common_pairs], rel=1e-12
    )
