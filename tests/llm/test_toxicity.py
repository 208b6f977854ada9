"""Test maximal-scoring segments against a brute-force reference, and the toxicity model for held-out accuracy."""

import random

import numpy as np
import pytest

from regulars.llm import jobs
from regulars.llm.toxicity import (
    ExtremeValues,
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from regulars.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, run_sql
from tests.support import collect_rows

# Made-up words used as placeholders for real insults.
TOXIC_WORDS = ["zorblat", "quuxhead", "snarfle"]
NON_TOXIC_WORDS = generate_words(random.Random(0), 400)
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_segments(scores: list[float], start: int, stop: int) -> list[tuple]:
    """Find maximal segments by taking the highest-scoring one and recursing to its left and right."""
    spans = [
        (sum(scores[a:b]), a, b)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    best, a, b = max(spans, default=(0, 0, 0))
    return (
        [
            *reference_segments(scores, start, a),
            (a, b, best),
            *reference_segments(scores, b, stop),
        ]
        if best > 0
        else []
    )


def test_maximal_segments_match_reference():
    rng = random.Random(1)
    for _ in range(300):
        scores = [
            rng.uniform(0.1, 4) if rng.random() < 0.3 else -1.0
            for _ in range(rng.randrange(45))
        ]
        positions = [pos for pos, score in enumerate(scores) if score > 0]
        segments = find_maximal_segments(
            positions, [scores[pos] for pos in positions], -1.0
        )
        assert np.ravel(segments) == pytest.approx(
            np.ravel(reference_segments(scores, 0, len(scores)))
        )


def test_extreme_value_fit_recovers_distribution_parameters():
    distribution = ExtremeValues.fit(
        2 + np.random.default_rng(2).exponential(1 / 0.7, 5000), 10**6, floor=2
    )
    assert (distribution.rate, distribution.decay) == pytest.approx(
        (0.005, 0.7), rel=0.05
    )
    assert distribution.surprise(np.array([9.0]), 100) > distribution.surprise(
        np.array([9.0]), 10_000
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    texts = [
        rng.choices(
            NON_TOXIC_WORDS + (5 * TOXIC_WORDS if doc_id % 4 == 0 else []), k=120
        )
        for doc_id in range(240)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)),
        (1, None),
        (None, 1),
        (0, 1),
        (999, 1),
    ]
    docs = documents(spark, [*enumerate(map(" ".join, texts)), (5, None)])
    return fit_toxicity_model(docs, create_small_table(spark, labels, LABELS_SCHEMA))


def test_detects_toxic_passages_in_very_long_text(spark, model):
    clean_words = random.Random(4).choices(NON_TOXIC_WORDS, k=100_000)
    toxic_passage = [
        "Zorblat!",
        NON_TOXIC_WORDS[0],
        "QUUXHEAD,",
        "snarfling",
        "zorblat",
        "snarfle",
    ]
    texts = [
        clean_words,
        [*clean_words[:500], *toxic_passage, *clean_words[500:], *toxic_passage],
    ]
    clean, toxic = sorted(
        score_toxicity(
            documents(spark, enumerate(map(" ".join, texts))), model
        ).collect()
    )
    assert clean.score < 0.1 and clean.passages == [] and toxic.score > 0.9
    assert [(passage.start, passage.end) for passage in toxic.passages] == [
        (500, 506),
        (100_006, 100_012),
    ]


def test_learns_toxic_words_from_few_examples(spark):
    rng = random.Random(5)
    insults = [*TOXIC_WORDS, "blorfish", "grumbix", "twerzle", "fnarkin", "vexmuck"]
    toxic_passages = [
        [insults[(3 * doc_id + offset) % len(insults)] for offset in range(3)]
        for doc_id in range(11)
    ]
    texts = [
        " ".join(rng.choices(NON_TOXIC_WORDS, k=100) + passage)
        for passage in [*toxic_passages, *[[]] * 89]
    ]
    labels = create_small_table(
        spark,
        [(doc_id, int(doc_id < len(toxic_passages))) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(documents(spark, enumerate(texts)), labels)
    held_out_texts = [
        " ".join(rng.choices(NON_TOXIC_WORDS, k=100) + passage)
        for passage in ([], insults[1::3])
    ]
    clean, toxic = sorted(
        score_toxicity(documents(spark, enumerate(held_out_texts)), model).collect()
    )
    assert (
        set(insults) <= set(model.lexicon.forms.to_pylist())
        and clean.score < 0.5 < toxic.score
    )


def test_handles_edge_case_rows(spark, model):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "One"), (None, "One")])
    scores = [score for (score,) in collect_rows(score_toxicity(docs, model), "score")]
    assert (
        len(scores) == len(EDGE_CASE_TEXTS) + 2
        and len(set(scores)) == 1
        and 0 < scores[0] < 0.1
    )
    assert score_toxicity(docs.limit(0), model).isEmpty()
    untrained_model = fit_toxicity_model(
        docs, create_small_table(spark, [], LABELS_SCHEMA)
    )
    assert set(collect_rows(score_toxicity(docs, untrained_model), "score")) == {(0.5,)}


def test_job_has_high_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = dict(run_sql(large_dir, "SELECT doc_id, toxic FROM labels"))
    rows = jobs.toxicity_scores(spark, large_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.9
        and true_positives / (true_positives + false_positives) > 0.9
    )
