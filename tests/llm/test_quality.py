"""Test text statistics against a pure Python reference, and boosted trees for held-out accuracy and monotonicity."""

import random
from collections import Counter

import numpy as np
import pytest

from regulars.llm import jobs
from regulars.llm.boosting import BoostingParams
from regulars.llm.jobs_sql import QUALITY_COUNTS
from regulars.llm.quality import fit_quality_model, assess_quality, filter_by_quality
from regulars.llm.tables import read_corpus_table
from regulars.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    preserves_extra_columns,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, collect_as_dict, collect_rows

COUNT_COLUMNS = [
    f"statistics.{name}"
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(size=(4000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = BoostingParams().fit(features[:3000], labels[:3000], [0, 0, 0])
    assert np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:]) > 0.97


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_with_non_monotonic_labels(direction):
    rng = np.random.default_rng(1)
    features = rng.uniform(size=(3000, 3))
    labels = (
        np.sin(14 * features[:, 0]) + direction * features[:, 0] * features[:, 1]
        > rng.normal(size=3000) / 4
    )
    sweeps = np.repeat(features[:100], 60, axis=0)
    sweeps[:, 0] = np.tile(np.linspace(-0.1, 1.1, 60), 100)

    def compute_probability_deltas(constraints: list[int]) -> np.ndarray:
        model = BoostingParams(n_trees=30).fit(features, labels, constraints)
        return direction * np.diff(model.probability(sweeps).reshape(100, 60))

    constrained = compute_probability_deltas([direction, 0, 0])
    assert (
        constrained.min() >= -1e-12
        and constrained.max() > 0.01
        and compute_probability_deltas([0, 0, 0]).min() < -0.1
    )


def test_counts_and_base_rules_on_edge_case_rows(spark):
    rng, fragments = random.Random(2), ["a ", "b ", "a\n", "é😀#\t", "\r\n", " "]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzzed_texts, generate_text(rng, 800_000)]
    rows = [*enumerate(texts), (3, "One"), (None, generate_text(rng, 10))]
    docs = documents(spark, rows)
    untrained_model = fit_quality_model(
        docs, create_small_table(spark, [(1, None)], "doc_id long, quality int")
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assessments = assess_quality(docs, untrained_model).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "score"
    )
    assert_same_rows(assessments, [(*row, not row[-1], 0.5) for row in expected])
    filtered_docs = filter_by_quality(docs, untrained_model)
    assert_same_rows(
        filtered_docs.select("doc_id"), [row[:1] for row in expected if not row[-1]]
    )
    assert filtered_docs.columns == docs.columns and preserves_extra_columns(
        filtered_docs
    )
    assert assess_quality(docs.limit(0), untrained_model).isEmpty()
    with pytest.raises(ValueError, match="no such features: colour"):
        fit_quality_model(docs, docs, constraints={"colour": 1})


def test_predictions_match_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scores = collect_as_dict(
        assess_quality(docs, fit_quality_model(docs, labels.filter("doc_id % 3 > 0"))),
        "doc_id",
        "score",
    )
    held_out = collect_rows(labels.filter("doc_id % 3 = 0"), "doc_id", "quality")
    assert (
        np.mean([(scores[doc_id] >= 0.5) == quality for doc_id, quality in held_out])
        > 0.95
    )


def test_job_matches_reference_on_sample_documents(spark, medium_dir):
    assessments = jobs.quality_assessments(spark, medium_dir)
    assert_same_rows(
        assessments.drop("kept", "score"), run_sql(medium_dir, QUALITY_COUNTS)
    )
    assert set(collect_rows(assessments, "base_failed", "kept")) == {
        (True, False),
        (False, False),
        (False, True),
    }
