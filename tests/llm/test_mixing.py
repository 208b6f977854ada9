"""Test hash-threshold sampling against a sort-based reference, and capped targets against iterative redistribution."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from regulars.llm import jobs, mixing
from regulars.llm.jobs_sql import MIXTURE_TARGETS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, collect_as_dict, get_physical_plan


def test_assigns_source_weights_in_code_point_order_with_nulls_last():
    weights = mixing.cyclic_weights([None, "b", "é", "B", "a10", "a9"])
    assert weights == {"B": 1, "a10": 2, "a9": 3, "b": 1, "é": 2, None: 3}


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 1, "b": 10, "c": 89, "unweighted": 5}
    weights = {"a": 3, "b": 1, "c": 1}
    assert mixing.compute_capped_targets(sizes, weights, Fraction(100), 3) == {
        "a": 3,
        "b": 30,
        "c": 67,
        "unweighted": 0,
    }
    assert mixing.compute_capped_targets(sizes, weights, Fraction(999), 3) == {
        "a": 3,
        "b": 30,
        "c": 267,
        "unweighted": 0,
    }


def test_threshold_samples_match_sort_based_reference_and_are_nested(strained):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 60), rng.choice(["a", "a", "a", "b", None]))
        for doc_id in range(900)
    ]
    mixture = mixing.plan_mixture(
        documents(strained, rows, "source string"),
        budgets=[0.1, 0.5, 1.4],
        bucket_bits=5,
    )
    sorted_by_hash = sorted(mixture.sizes.collect(), key=lambda row: row.draw)
    previous_sample = Counter()
    for budget in mixture.budgets:
        report = mixture.report(budget)
        expected = Counter()
        for source, remaining in collect_as_dict(report, "source", "target").items():
            for row in 3 * [row for row in sorted_by_hash if row.source == source]:
                if 2 * remaining < row.size:
                    break
                remaining -= row.size
                expected[row.doc_id] += 1
        assert (
            Counter(collect_as_dict(report, "doc_id", "copies"))
            == expected
            >= previous_sample
        )
        previous_sample = expected
    assert not re.search(
        "Python|Pandas|Arrow|Sort|hashpartitioning", get_physical_plan(report)
    )
    with pytest.raises(ValueError, match="not for 0.7"):
        mixture.report(0.7)


def test_handles_edge_case_rows(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (3, "One", None),
        (None, "no id", None),
        (20, "word " * 100_000, "long"),
        (21, None, "blank"),
    ]
    docs = documents(spark, rows, "source string")
    mixture = mixing.plan_mixture(docs)
    copies_by_source = {None: 3, "long": 1, "blank": 0}
    expected = [
        (doc_id, len(split_words(text)), copies_by_source[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows(mixture.report().select("doc_id", "size", "copies"), expected)
    mixed_docs = mixture.apply(docs)
    assert_same_rows(
        mixed_docs.select("doc_id", "text", "source"),
        [row for row in rows for _ in range(copies_by_source[row[2]])],
    )
    assert mixed_docs.columns == docs.columns and preserves_extra_columns(mixed_docs)
    assert mixing.plan_mixture(docs.limit(0)).report().isEmpty()


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="more than 1 sources"):
        mixing.plan_mixture(
            documents(spark, [(1, "x", "a"), (2, "y", "b")], "source string")
        )


def test_job_meets_reference_targets_on_sample_documents(spark, medium_dir):
    report = jobs.source_mixture(spark, medium_dir)
    assert_same_rows(
        report.select("doc_id", "size", "source_size", "target"),
        run_sql(medium_dir, MIXTURE_TARGETS),
    )
    totals = report.groupBy("source", "target").agg({"taken": "sum", "size": "max"})
    assert all(
        abs(row["sum(taken)"] - row.target) <= row["max(size)"] / 2
        for row in totals.collect()
    )
