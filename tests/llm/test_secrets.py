"""Test secret scanning against a Python regex reference. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from regulars.llm import jobs
from regulars.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    redact_secrets,
    samples_from_corpus,
)
from regulars.llm.tables import read_corpus_table
from regulars.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    run_sql,
)
from tests.support import collect_as_dict, get_physical_plan

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
SAMPLES_SCHEMA = "sample string, is_random boolean"


def reference_spans(text: str | None) -> list[tuple]:
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_id(findings) -> dict[int, list[tuple]]:
    return {row.doc_id: list(map(tuple, row.spans)) for row in findings.collect()}


@pytest.fixture(scope="module")
def patterns_only(spark):
    return fit_randomness_model(
        create_small_table(
            spark, [("word", False), (None, True), ("x", None)], SAMPLES_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_randomness_model(
        samples_from_corpus(read_corpus_table(spark, small_dir, "documents"))
    )


def test_pattern_spans_match_reference_on_fuzzed_and_edge_case_texts(
    spark, patterns_only
):
    keywords = ["token", "PassWord", "api_key", "apiKey", "ſecret", "secret="]
    fragments = [*"=: '\"\n😀é", *keywords, "AKIA", "ABCD1234", "0a1b2c3d4e5f"]
    rng = random.Random(1)
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *fuzzed_texts,
                "secret=token = abcdefgh",
                f"😀 {'ab12' * 6} " * 5000,
            ]
        )
    )
    findings = find_secrets(documents(spark, texts.items()), patterns_only)
    assert collect_spans_by_id(findings) == {
        doc_id: reference_spans(text) for doc_id, text in texts.items()
    }
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(findings))


def test_log_likelihood_ratio_matches_transition_counts(spark):
    model = fit_randomness_model(
        create_small_table(
            spark, [("ab", True), ("aa", False), ("aa", False)], SAMPLES_SCHEMA
        ),
        smoothing=1,
    )
    ratio = spark.range(1).select(model.log_likelihood_ratio(F.lit("ab"))).first()[0]
    assert ratio == pytest.approx(math.log((2 / 68 * 2 / 68) / (3 / 69 * 1 / 69)))


def test_distinguishes_random_tokens_from_unseen_identifiers(spark, model, medium_dir):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789abcdef",
    ]
    secrets = ["".join(rng.choices(rng.choice(alphabets), k=22)) for _ in range(300)]
    (text,) = run_sql(
        medium_dir,
        "SELECT string_agg(text, ' ' ORDER BY doc_id) FROM documents WHERE doc_id > 900",
    )[0]
    words = re.findall(r"\b[a-z]{5,}\b", text)
    naming_styles = [
        "_".join,
        "-".join,
        "/".join,
        lambda parts: "".join(map(str.title, parts)),
    ]
    identifiers = [rng.choice(naming_styles)(rng.sample(words, 3)) for _ in range(300)]
    spans = collect_spans_by_id(
        find_secrets(
            documents(
                spark, enumerate(f"é {token}." for token in secrets + identifiers)
            ),
            model,
        )
    )
    assert sum(spans[doc_id] == [("random", 2, 24)] for doc_id in range(300)) >= 290
    assert sum(bool(spans[doc_id]) for doc_id in range(300, 600)) <= 3


def test_redaction_handles_edge_case_rows(spark, model):
    text = f"😀 token = '{'0a1b' * 10}' and Zx8Qp2Lk9Vb7Nm4Rt6Yw, AKIA{'Q7' * 8}"
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (20, text), (20, text), (None, text)]
    )
    spans = collect_spans_by_id(find_secrets(docs, model))[None]
    assert [kind for kind, _, _ in spans] == [
        "assign",
        "hex",
        "random",
        "random",
        "access",
        "random",
    ]
    redacted = redact_secrets(docs, model, "#")
    assert collect_as_dict(redacted, "doc_id", "text") == dict(
        enumerate(EDGE_CASE_TEXTS)
    ) | dict.fromkeys([20, None], "😀 #' and #, #")
    assert redacted.count() == docs.count() and preserves_extra_columns(redacted)
    assert find_secrets(
        docs.limit(0), fit_randomness_model(samples_from_corpus(docs.limit(0)))
    ).isEmpty()


def test_job_matches_reference_on_sample_documents(spark, medium_dir):
    texts = dict(run_sql(medium_dir, "SELECT doc_id, text FROM documents"))
    rows = jobs.secret_findings(spark, medium_dir).collect()
    assert len(rows) == len(texts) and all(
        row.n_random == row.n_assign + row.n_access for row in rows
    )
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
