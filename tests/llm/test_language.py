"""Test language identification accuracy on held-out data."""

import random
import zlib

import numpy as np
import pytest

from regulars.llm import jobs
from regulars.llm.language import (
    fit_language_model,
    fit_svm,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    run_sql,
)
from tests.support import collect_as_dict, collect_rows

# Syllables for synthetic languages that reuse real language codes. Languages in a family differ by one syllable.
SYLLABLES = {
    "da": "sk en er tt vi ød",
    "nb": "sk en er tt vi øy",
    "sv": "sk en er tt vi äk",
    "es": "ca do la mi ro ñe",
    "pt": "ca do la mi ro ão",
    "xx": "ши жа ло",
}


def generate_language_text(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 25 + ["da"] * 600
    rows = [
        (doc_id, generate_language_text(rng, language, 40), language)
        for doc_id, language in enumerate(languages)
    ]
    edge_cases = [
        rows[0],
        (None, "no id", "zz"),
        (1000, None, "zz"),
        (1001, "123", "zz"),
        (1002, "unlabelled", None),
    ]
    return fit_language_model(
        documents(spark, rows + edge_cases, "lang string"), max_training_rows=150
    )


def test_svm_converges_to_maximum_margin():
    examples = [
        (np.array([0, 1]), np.array(values))
        for values in ([0.8, 0.6], [0.6, 0.8], [1.0, 0.0], [0.0, 1.0])
    ]
    weights = fit_svm(examples, np.array([1, -1, 1, -1]), cost=1000, max_passes=1000)
    assert weights[:2] == pytest.approx([5, -5], abs=0.2)


def test_distinguishes_similar_languages_within_family(spark, model):
    languages_by_family = {
        family: list(classifier.classes)
        for family, classifier in model.within_family.items()
    }
    assert languages_by_family == {
        "Germanic": ["da", "nb", "sv"],
        "Romance": ["es", "pt"],
        "xx": ["xx"],
    }
    assert (
        len(model.within_family["Germanic"].weights)
        == len(model.between_families.weights)
        == 3
    )
    rng = random.Random(2)
    labels = dict(enumerate([*SYLLABLES] * 20))
    docs = documents(
        spark,
        [
            (doc_id, generate_language_text(rng, language, 25).upper())
            for doc_id, language in labels.items()
        ],
    )
    assert (
        collect_as_dict(identify_languages(docs, model), "doc_id", "lang_pred")
        == labels
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    long_text = (
        generate_language_text(rng, "es", 2000)
        + " "
        + generate_language_text(rng, "sv", 100_000)
    )
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (20, long_text),
            (20, long_text),
            (None, generate_language_text(rng, "pt", 30)),
        ],
    )
    predictions = collect_rows(identify_languages(docs, model))
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (0, 1, 2, 7)
    ]
    assert (
        predictions[0][1] == "pt"
        and predictions[-1] == predictions[-2]
        and predictions[-1][1] == "sv"
    )
    filtered_docs = filter_by_language(
        docs, model, min_score=0.8, languages=["sv", "es"]
    )
    assert collect_rows(filtered_docs, "doc_id") == [
        (20,),
        (20,),
    ] and preserves_extra_columns(filtered_docs)
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_handles_single_language_and_empty_training_sets(spark):
    docs = documents(spark, [(1, "some words", "en"), (2, "", "en")], "lang string")
    assert collect_rows(identify_languages(docs, fit_language_model(docs))) == [
        (1, "en", 1.0),
        (2, "und", 0.0),
    ]
    assert collect_rows(
        identify_languages(docs, fit_language_model(docs.limit(0)))
    ) == [(1, "und", 0.0), (2, "und", 0.0)]


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = dict(run_sql(medium_dir, "SELECT doc_id, lang FROM documents"))
    rows = jobs.document_languages(spark, medium_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
