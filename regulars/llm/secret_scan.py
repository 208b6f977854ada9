"""Detect credentials in text using only native DataFrame operations.

Regular expressions match well-known formats. Every long token is also scored by two character-level Markov models, one
for random strings and one for ordinary identifiers, and is reported if it is much more likely under the first.
Scanning requires no shuffle.
"""

import json
import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.expressions import let, prefix_scan

# Well-known formats by kind: a value assigned to a sensitive name, a cloud access key, a long hexadecimal string.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

ALPHABET = string.ascii_letters + string.digits + "+/_-"

_N_STATES = len(ALPHABET) + 1
_SPAN_ARRAY_TYPE = "array<struct<start: long, rank: int, end: long>>"


def _transitions(token: Column) -> Column:
    """Encode each character transition as an integer. State 0 is the start state or a character outside `ALPHABET`."""
    char_states = F.transform(
        F.split(token, ""), lambda character: F.position(character, F.lit(ALPHABET))
    )
    return let(
        char_states,
        lambda states: F.transform(
            states,
            lambda state, i: _N_STATES * F.nvl(F.get(states, i - 1), F.lit(0)) + state,
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus ordinary identifiers.

    A token of at least `min_length` characters is classified as a secret if its log-likelihood ratio is at least
    `min_log_ratio` in total and at least `min_log_ratio_per_character` on average.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_log_ratio: float = 12.0
    min_log_ratio_per_character: float = 0.5

    def log_likelihood_ratio(self, token: Column) -> Column:
        # Use one constant-folded JSON literal to avoid thousands of array elements in the query plan.
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )

    def is_secret(self, token: Column) -> Column:
        threshold = F.greatest(
            F.lit(self.min_log_ratio),
            self.min_log_ratio_per_character * F.length(token),
        )
        return self.log_likelihood_ratio(token) >= threshold


def fit_randomness_model(samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
    """Fit the model on all labelled `(sample, is_random)` rows, collecting only the two transition count tables.

    Rows containing nulls are ignored. Unless both classes are present, the model detects nothing.
    """
    transitions = samples.select(
        F.col("is_random").cast("boolean"),
        F.explode(_transitions(F.col("sample"))).alias("step"),
    )
    rows = transitions.dropna().groupBy("is_random", "step").count().collect()
    if len({row.is_random for row in rows}) < 2:
        return RandomnessModel((0.0,) * _N_STATES**2)
    counts = {kind: [smoothing] * _N_STATES**2 for kind in (True, False)}
    totals = {kind: [smoothing * _N_STATES] * _N_STATES for kind in (True, False)}
    for kind, transition, count in rows:
        counts[kind][transition] += count
        totals[kind][transition // _N_STATES] += count

    def get_probability(kind: bool, transition: int) -> float:
        return counts[kind][transition] / totals[kind][transition // _N_STATES]

    return RandomnessModel(
        tuple(
            math.log(get_probability(True, i) / get_probability(False, i))
            for i in range(_N_STATES**2)
        )
    )


def samples_from_corpus(docs: DataFrame, max_training_rows: int = 2000) -> DataFrame:
    """Generate synthetic labelled samples from at most `max_training_rows` documents of an unlabelled corpus.

    Negative samples are identifiers built by joining the documents' words in common naming styles. Positive samples
    are random strings built from digests of the texts, in the encodings that credentials use.
    """
    sample_key = F.xxhash64(F.lit("sample"), "doc_id").alias("draw")
    sampled_keys = docs.select(sample_key).orderBy("draw").limit(max_training_rows)
    texts = docs.select(sample_key, "text").join(
        F.broadcast(sampled_keys), "draw", "left_semi"
    )

    def build_identifier(word: Column, next_word: Column) -> Column:
        number = F.pmod(F.hash(word, next_word), F.lit(10**6)).cast("string")
        styles = [
            F.concat_ws("_", word, next_word),
            F.concat_ws("-", word, next_word),
            F.concat_ws("/", word, next_word),
            F.concat(word, F.initcap(next_word)),
            F.upper(F.concat_ws("_", word, next_word)),
            F.concat_ws("_", word, number),
        ]
        return F.elt(F.pmod(F.hash(next_word, word), F.lit(len(styles))) + 1, *styles)

    def build_encoded_digests(salt: Column) -> Column:
        digest = F.sha2(F.concat(salt.cast("string"), F.md5("text")), 256)
        base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
        alnum = F.translate(base64, "+/", "")
        return F.array(
            digest,
            F.upper(digest),
            base64,
            F.translate(base64, "+/", "-_"),
            F.upper(alnum),
            F.lower(alnum),
        )

    distinct_words = F.array_distinct(
        F.regexp_extract_all("text", F.lit("(?<![A-Za-z0-9])[A-Za-z]++(?![0-9])"), 0)
    )
    identifiers = let(
        distinct_words,
        lambda words: F.transform(
            words,
            lambda word, i: build_identifier(word, words[(i + 1) % F.size(words)]),
        ),
    )
    random_strings = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.lit(4)), lambda salt: build_encoded_digests(salt)
        )
    )
    by_label = F.explode(
        F.create_map(F.lit(False), identifiers, F.lit(True), random_strings)
    ).alias("is_random", "samples")
    return texts.select(by_label).select(
        F.explode("samples").alias("sample"), "is_random"
    )


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost non-overlapping matches of `pattern` that satisfy `predicate`.

    Spark does not return match offsets, so they are computed as a prefix sum of the match and gap lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps,
            matches,
            lambda gap, match: (F.length(gap) + F.length(match)).cast("long"),
        )
        ends = let(
            segment_lengths,
            lambda lengths: prefix_scan(lengths, lambda acc, length: acc + length),
        )
        return F.filter(
            F.zip_with(matches, ends, build_span), lambda span: span.isNotNull()
        )

    def build_span(match: Column, end: Column) -> Column:
        rank = F.lit(KINDS.index(kind)).alias("rank")
        return F.when(
            predicate(match),
            F.struct((end - F.length(match)).alias("start"), rank, end.alias("end")),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(
            F.exists(matches, lambda match: predicate(match)), locate_matches(matches)
        ).otherwise(F.array().cast(_SPAN_ARRAY_TYPE)),
    )


def secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Return an array of `(kind, start, end)`, sorted by start and then in `KINDS` order; empty for a null text.

    Positions are zero-based code point offsets with exclusive ends. Spans of different kinds may overlap: a `random`
    span inside an `assign` span distinguishes a real credential from a placeholder.
    """

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, PATTERNS["assign"], 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def resolve_kind(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = F.concat(
        _find_pattern_spans(text, "assign", PATTERNS["assign"], has_long_value),
        _find_pattern_spans(text, "access", PATTERNS["access"], F.isnotnull),
        _find_pattern_spans(text, "hex", PATTERNS["hex"], F.isnotnull),
        _find_pattern_spans(
            text,
            RANDOM,
            f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{model.min_length},}}+",
            model.is_secret,
        ),
    )
    return F.transform(F.sort_array(spans), resolve_kind)


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return `(doc_id, spans)` for every row, including duplicates and null ids. See `secret_spans`.

    Texts are never truncated. Other columns are ignored, and empty input gives an empty result.
    """
    return docs.select("doc_id", secret_spans(F.col("text"), model).alias("spans"))


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in `text` with `mask`. Overlapping spans share one mask, and a null text stays null."""
    text = F.col("text")

    def redact(spans: Column) -> Column:
        def build_redacted_text(max_ends: Column) -> Column:
            def build_masked_segment(span: Column, i: Column) -> Column:
                gap = span["start"] - max_ends[i]
                return F.when(
                    gap >= 0,
                    F.concat(F.substr(text, max_ends[i] + 1, gap), F.lit(mask)),
                )

            suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
            return F.concat(
                F.array_join(F.transform(spans, build_masked_segment), ""), suffix
            )

        # Compute the running maximum end offset before each span and after the last one.
        ends = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        return let(
            let(ends, lambda offsets: prefix_scan(offsets, F.greatest)),
            build_redacted_text,
        )

    return docs.withColumn("text", let(secret_spans(text, model), redact))
