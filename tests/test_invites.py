"""Tests for invitation graphs that cannot be traversed with a fixed number of joins."""

import random

import pytest

from regulars.plans import growth, growth_sql
from tests.support import assert_same_rows, jan, run_sql, write_tables


@pytest.fixture(scope="module")
def graph_dir(tmp_path_factory) -> str:
    """Write a graph with a 300-node chain, cycles of 2, 8 and 37 nodes with trees and a long path attached, and a star."""
    rng = random.Random(3)
    parents = {0: None} | {node: node - 1 for node in range(1, 300)}
    for cycle_size in (2, 8, 37):
        cycle_start = len(parents)
        parents |= {
            cycle_start + offset: cycle_start + (offset + 1) % cycle_size
            for offset in range(cycle_size)
        }
        for node in range(len(parents), len(parents) + 30):
            parents[node] = rng.randrange(cycle_start, node)
    parents |= {node: node - 1 for node in range(len(parents), len(parents) + 70)}
    parents |= dict.fromkeys(range(len(parents), len(parents) + 200), 150)
    ids = rng.sample(range(1, 10**6), len(parents))
    users = [
        {
            "user_id": ids[node],
            "org_id": ids[node],
            "invited_by_user_id": None if parent is None else ids[parent],
        }
        for node, parent in parents.items()
    ]
    sessions = [(jan(day), user_id, 1) for user_id in ids[::3] for day in (1, 2, 3)]
    return write_tables(
        tmp_path_factory.mktemp("graph"), users=users, engagement=sessions
    )


@pytest.mark.parametrize(
    "name", ["invite_roots", "invite_downstream_adoption", "org_invite_components"]
)
def test_graph_jobs_match_reference_sql_on_long_chains_and_cycles(
    spark, graph_dir, name
):
    assert_same_rows(
        getattr(growth, name)(spark, graph_dir),
        run_sql(graph_dir, getattr(growth_sql, name.upper()))[1],
    )
