"""Document quality filtering: two heuristic rules, followed by boosted trees over text statistics."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import run_sums, struct_array, make_text_udf, utf8_bytes
from regulars.llm.boosting import BoostingParams, FlatTrees
from regulars.llm.sampling import sample_labels
from regulars.llm.words import Words, mix

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_short_words",
    "n_upper_words",
    "n_digits",
    "n_exclamations",
    "n_stops",
)

# Each feature is a ratio of statistics, given as (numerator, denominator). A denominator of None means 1.
FEATURES = {
    "length": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "upper_case_words": ("n_upper_words", "n_words"),
    "digits": ("n_digits", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
    "full_stops": ("n_stops", "n_words"),
}

# The score must never increase with these features, regardless of the training labels.
MONOTONE_CONSTRAINTS = dict.fromkeys(
    (
        "symbols",
        "duplicate_lines",
        "repeated_words",
        "doubled_words",
        "upper_case_words",
        "exclamations",
    ),
    -1,
)


def _is_duplicated(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that match another row on all keys."""
    order = np.lexsort(keys) if len(keys) > 1 else np.argsort(keys[0])
    equals_next = np.logical_and.reduce([np.diff(key[order]) == 0 for key in keys])
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:][equals_next]] = is_duplicate[order[:-1][equals_next]] = True
    return is_duplicate


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in repeated n-grams per text. Candidates are found by hash, then verified word by word."""

    def get_ngram_keys(starts: np.ndarray) -> list[np.ndarray]:
        return [
            text_indices[starts],
            *(words.codes[starts + offset] for offset in range(REPEAT_WINDOW)),
        ]

    text_indices, starts = words.text_numbers, words.window_starts(REPEAT_WINDOW)
    hashes = np.zeros(len(starts), np.uint64)
    for column in get_ngram_keys(starts):
        hashes = mix(hashes, column)
    starts = starts[_is_duplicated(hashes)]
    starts = starts[_is_duplicated(*get_ngram_keys(starts))]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return run_sums(is_covered, words.bounds)


def _count_distinct(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = np.sort(text_indices.astype(np.int64) << 32 | codes)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=n_texts)


def _line_counts(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_nonblank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_indices = line_lists.value_parent_indices().to_numpy()[is_nonblank]
    codes = lines.dictionary_encode().indices.to_numpy()
    return np.bincount(text_indices, minlength=len(texts)), _count_distinct(
        text_indices, codes[is_nonblank], len(texts)
    )


def _compute_statistics(texts: pa.StringArray) -> pa.Array:
    def count_characters(characters: str) -> np.ndarray:
        return words.total(
            run_sums(np.isin(vocab_bytes, list(characters.encode())), vocab_bounds)
        )

    words = Words.of(texts)
    vocab_bytes, vocab_bounds = utf8_bytes(words.vocabulary)
    text_indices = words.text_numbers
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    equals_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    n_lines, n_distinct_lines = _line_counts(texts)
    return struct_array(
        n_words=words.counts,
        word_chars=words.total(lengths),
        n_symbols=count_characters(SYMBOLS),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
        n_distinct_words=_count_distinct(text_indices, words.codes, len(texts)),
        n_doubled_words=run_sums(equals_previous, words.bounds),
        n_short_words=words.total(lengths <= 3),
        n_upper_words=words.total(pc.utf8_is_upper(words.vocabulary)),
        n_digits=count_characters("0123456789"),
        n_exclamations=count_characters("!?"),
        n_stops=count_characters("."),
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the exact `STATISTICS` counts for the whole text. All are 0 for a null or empty text.

    `word_chars` counts code points. `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    `n_repeat_words` counts the words in any n-gram of `REPEAT_WINDOW` words that occurs more than once in the text.
    """
    return make_text_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )(text)


def _features(statistics: pa.StructArray) -> np.ndarray:
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    return np.column_stack(
        [
            counts[numer] / np.maximum(counts.get(denom, 1), 1)
            for numer, denom in FEATURES.values()
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    trees: FlatTrees

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a text is high quality, given its `text_statistics`."""

        def predict_probability(batch: pa.Array) -> pa.Array:
            return pa.array(self.trees.probability(_features(batch)))

        return F.arrow_udf(predict_probability, "double")(statistics)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting_params: BoostingParams = BoostingParams(),
    max_training_rows: int = 20_000,
) -> QualityModel:
    """Fit a classifier for `labels.quality` (1 is good) on the statistics of at most `max_training_rows` documents.

    `constraints` maps names in `FEATURES` to monotone constraints on the score: +1 for non-decreasing, -1 for
    non-increasing. Null labels are ignored and ids are deduplicated. With no labels, every text scores 0.5.
    """
    if unknown := sorted(set(constraints) - set(FEATURES)):
        raise ValueError(f"no such features: {', '.join(unknown)}")
    sample = docs.select("doc_id", "text").join(
        sample_labels(labels, "quality", max_training_rows), "doc_id"
    )
    sample_stats = sample.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    )
    training_data = sample_stats.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    features = _features(training_data["statistics"].combine_chunks())
    is_good = training_data["label"].to_numpy() > 0
    return QualityModel(
        boosting_params.fit(
            features, is_good, [constraints.get(name, 0) for name in FEATURES]
        )
    )


def _with_quality_columns(
    df: DataFrame, text_col: str, model: QualityModel, min_score: float
) -> DataFrame:
    n_words = F.col("statistics.n_words")
    n_repeated = F.col("statistics.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    return (
        df.withColumn("statistics", text_statistics(text_col))
        .withColumns({"base_failed": base_failed, "score": model.score("statistics")})
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
    )


def assess_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return `(doc_id, statistics, base_failed, score, kept)` for every row, including duplicates and null ids.

    A text fails the base rules if it has fewer than `MIN_WORDS` words (including null and empty texts), or if more
    than `MAX_REPEATED_PERCENT` percent of its words are in repeated n-grams. Any other text is kept if it scores at
    least `min_score`. Other columns are ignored, and empty input gives an empty result.
    """
    return _with_quality_columns(
        docs.select("doc_id", "text"), "text", model, min_score
    ).drop("text")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that `assess_quality` marks as kept, with all their original columns."""
    return (
        _with_quality_columns(
            docs.select(F.struct("*").alias("row")), "row.text", model, min_score
        )
        .filter("kept")
        .select("row.*")
    )
