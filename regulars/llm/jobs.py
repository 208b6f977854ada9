"""Corpus jobs. Each applies one operator, with its production settings, to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm import (
    language,
    lines,
    mixing,
    neighbours,
    packing,
    passages,
    quality,
    secret_scan,
    simhash,
    tokens,
    toxicity,
)
from regulars.llm.expressions import is_held_out
from regulars.llm.tables import read_corpus_table


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, shingle_words, max_distance)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is a multiple of `query_every`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: lines.LineDedupRule = lines.LineDedupRule(),
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document, and count the removed lines."""
    return lines.remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), rule
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list its toxic passages. One of five folds is held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(5, 0)
    model = toxicity.fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    spans = F.transform(
        "passages", lambda passage: F.concat_ws(":", passage["start"], passage["end"])
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("passages"),
    )


def deduplicated_passages(
    spark: SparkSession,
    data_dir: str,
    *,
    search: passages.PassageSearch = passages.PassageSearch(),
) -> DataFrame:
    """Remove passages that each document duplicates from earlier documents, and list those source documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.remove_passages(docs, passages.find_repeated_passages(docs, search))


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    window: int = 2048,
) -> DataFrame:
    """Pack the documents into training sequences, and list each piece with its position and token id checksum."""
    pieces = tokens.tokenize_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file, window
    )
    return packing.build_packing_manifest(pieces, window)


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    window: int = 2048,
) -> DataFrame:
    """Pack the documents and return the padded sequences of token ids."""
    return packing.pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file, window
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of three folds is held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(3, 1)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's suspected credential spans, with counts by kind and a digest of the pattern matches."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    model = secret_scan.fit_randomness_model(secret_scan.samples_from_corpus(docs))
    pattern_spans = F.filter("spans", lambda span: span["kind"] != secret_scan.RANDOM)
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mixture, with source weights cycling through 1, 2, 3."""
    return mixing.plan_mixture(read_corpus_table(spark, data_dir, "documents")).report()


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality statistics, and decide whether to keep it using fixed rules and boosted trees."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    count_cols = [
        f"statistics.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    return quality.assess_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "score"
    )
