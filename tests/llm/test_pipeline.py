"""Test that each corpus pipeline stage is applied to the previous stage's output."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from regulars.llm.tables import read_corpus_table
from regulars.sources.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    preserves_extra_columns,
)
from tests.support import collect_as_dict, get_file_mtimes, in_order, collect_rows

LINE = generate_text(random.Random(2), 12)
LONG_TEXT = generate_text(random.Random(3), 5000)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, LINE),
    (10, LINE),
    (11, LINE),
    (None, LINE),
    (12, LONG_TEXT),
]


def test_pipeline_end_to_end_on_sample_and_edge_case_rows(
    spark, small_dir, tmp_path, folder
):
    sample = collect_rows(read_corpus_table(spark, small_dir, "documents"))
    original = next(
        text for _, text, lang, *_ in sample if lang == "en" and len(text) > 3000
    )
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (2000, original),
        (2001, " ".join(reversed(original.split()))),
        (2002, "\t".join(reversed(original.split()))),
        (2003, " ".join([original] * 100)),
        (None, original[::-1]),
    ]
    rows = [
        *sample,
        sample[0],
        *((doc_id, text, None, None, None) for doc_id, text in edge_cases),
    ]
    docs = documents(spark, rows, "lang string, source string, n_chars long")
    docs = docs.withColumns(
        {name: F.array(F.lit(name)) for name in ("n_near_copies", "a.b")}
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path), folder)
    stage_outputs = [
        spark.read.parquet(f"{folder}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    lang_filtered, line_deduped, near_deduped, mixed = (
        collect_as_dict(df, "doc_id", "text") for df in stage_outputs
    )
    assert not lang_filtered.keys() & {1000, 1001, 1002, 1007}
    assert sum(doc_id in lang_filtered for doc_id, *_ in sample) >= 0.98 * len(sample)
    assert line_deduped.keys() == lang_filtered.keys() and len(line_deduped[2000]) < 100
    assert stage_outputs[1].filter(F.col("n_chars") != F.length("text")).isEmpty()
    assert near_deduped.keys() & {None, 2001, 2002} == {2001} and stage_outputs[
        2
    ].count() == len(near_deduped)
    copy_counts = Counter(collect_rows(stage_outputs[3], "doc_id"))
    assert mixed.items() < near_deduped.items() and 1 < max(copy_counts.values()) <= 3
    assert Counter(collect_rows(pieces.filter("start = 0"), "doc_id")) == copy_counts
    assert pieces.filter(F.crc32("ids") != F.col("ids_crc32")).isEmpty()

    mtimes_before_rerun = get_file_mtimes(folder)
    corpus_pipeline.run(spark, str(tmp_path), folder)
    assert get_file_mtimes(folder) == mtimes_before_rerun
    new_docs = docs.limit(1).withColumn(
        "text", F.lit(generate_text(random.Random(1), 20))
    )
    new_docs.write.mode("append").parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(ValueError, match="another input"):
        corpus_pipeline.run(spark, str(tmp_path), folder)


def test_empty_corpus_produces_no_pieces(spark, small_dir, tmp_path):
    read_corpus_table(spark, small_dir, "documents").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.fixture
def odd_docs(spark):
    """Edge-case rows with null language, source and length that the first stage would normally filter out."""
    return documents(
        spark,
        [(*row, None, None, None) for row in EDGE_CASE_ROWS],
        "lang string, source string, n_chars long",
    )


def collect_stage_texts(stage, docs) -> list[tuple]:
    result = materialize(stage(docs.sparkSession, docs, ""))
    assert result.dtypes == docs.dtypes and preserves_extra_columns(result)
    return collect_rows(result, "doc_id", "text")


def test_language_filter_on_unlabeled_corpus_drops_only_texts_without_letters(odd_docs):
    expected = in_order(
        row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
    )
    assert (
        collect_stage_texts(corpus_pipeline.keep_known_languages, odd_docs) == expected
    )


def test_line_dedup_keeps_all_edge_case_rows(odd_docs):
    expected = in_order(
        (doc_id, "" if doc_id == 11 else text) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        collect_stage_texts(corpus_pipeline.remove_repeated_lines, odd_docs) == expected
    )


def test_near_dedup_keeps_one_blank_text_and_one_copy(odd_docs):
    deduped_rows = collect_stage_texts(corpus_pipeline.drop_near_duplicates, odd_docs)
    assert [doc_id for doc_id, _ in deduped_rows] == [0, 3, 4, 5, 6, 7, 10, 12]


def test_mixing_samples_each_row_once_when_all_sources_are_null(odd_docs):
    assert collect_stage_texts(corpus_pipeline.mix_sources, odd_docs) == in_order(
        EDGE_CASE_ROWS
    )


def test_packing_includes_all_edge_case_rows(spark, odd_docs):
    pieces = corpus_pipeline.pack_sequences(spark, odd_docs, "").collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )
    assert {piece.length for piece in pieces if piece.doc_id in (0, 1, 2)} == {1}
