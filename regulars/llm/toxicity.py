"""Detect toxic passages as maximal-scoring segments of per-word scores.

Each word is scored by its toxic-versus-clean log-odds under a Dirichlet mixture prior (Sjölander et al., 1996).
A single pass finds all maximal segments (Ruzzo and Tompa, 1999), and the extreme-value distribution of segment scores
in clean text gives their length-adjusted significance (Karlin and Altschul, 1990). As a result, a long text neither
dilutes an abusive paragraph nor gets flagged for accumulating isolated matches.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import chunk_text_batches, make_text_udf
from regulars.llm.boosting import sigmoid
from regulars.llm.groups import StagingTables
from regulars.llm.sampling import sample_labels
from regulars.llm.words import Words

# Words are also matched by prefix, so that scores generalize to inflections not seen in training.
STEM_LENGTHS = (4, 6)

_N_FOLDS = 4
_PUNCTUATION = string.punctuation + "«»“”‘’„…¿¡"
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_ASSESSMENT_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


class Segment(NamedTuple):
    """A word range `[start, end)` and its total score."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores before (`low`) and after (`high`) it.

    `lower` is the index of the nearest preceding candidate with a smaller `low`.
    """

    start: int
    end: int
    low: float
    high: float
    lower: int


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], background: float
) -> list[Segment]:
    """Find all maximal-scoring segments in linear time. Words not in `positions` score `background` (negative)."""
    candidates, total, next_pos = [], 0.0, 0
    for pos, score in zip(positions, scores):
        start = pos
        low = total + background * (pos - next_pos)
        prev_index = len(candidates) - 1
        total, next_pos = low + score, pos + 1
        while prev_index >= 0 and (
            candidates[prev_index].low >= low or candidates[prev_index].high < total
        ):
            previous = candidates[prev_index]
            if previous.low < low:
                start, low = previous.start, previous.low
                del candidates[prev_index:]
            prev_index = previous.lower
        candidates.append(_Candidate(start, next_pos, low, total, prev_index))
    return [
        Segment(candidate.start, candidate.end, candidate.high - candidate.low)
        for candidate in candidates
    ]


def _extract_word_forms(vocabulary: pa.StringArray) -> list[pa.StringArray]:
    """Return the lowercased, punctuation-trimmed words, followed by their stems as `<prefix> <stem length>`."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, n), str(n), " "
        )
        for n in STEM_LENGTHS
    ]
    return [normalized, *stems]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic word forms. A word scores the maximum over its forms, or `background` if none match."""

    forms: pa.StringArray
    log_odds: np.ndarray
    background: float

    def scan(self, texts: pa.StringArray) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the word count and maximal segments of each text."""
        words = Words.of(texts)
        lookup = np.append(self.log_odds, 0)
        form_scores = [
            lookup[pc.index_in(form, self.forms).fill_null(-1).to_numpy()]
            for form in _extract_word_forms(words.vocabulary)
        ]
        scores = np.max(form_scores, axis=0)[words.codes]
        matches = np.flatnonzero(scores)
        matches_by_text = np.split(
            matches, np.searchsorted(matches, words.bounds[1:-1])
        )
        for offset, n_words, indices in zip(
            words.bounds, words.counts.tolist(), matches_by_text
        ):
            yield n_words, find_maximal_segments(
                (indices - offset).tolist(), scores[indices].tolist(), self.background
            )


@dataclass(frozen=True)
class ExtremeValues:
    """Extreme-value model of segment scores in clean text.

    The expected number of segments per word that score at least `score` is `rate * exp(-decay * (score - floor))`.
    """

    floor: float
    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_words: int, floor: float) -> "ExtremeValues":
        """Fit to all segment scores in `n_words` clean words, plus a pseudocount with the decay of true log-odds."""
        return cls(
            floor,
            (len(scores) + 1) / (n_words + 1),
            (len(scores) + 1) / ((scores - floor).sum() + 1),
        )

    def surprise(self, scores: np.ndarray, n_words: int) -> np.ndarray:
        """Return the negative log E-value of each score.

        The E-value is the expected number of segments scoring at least as high in a clean text of `n_words` words.
        """
        return self.decay * (scores - self.floor) - math.log(
            self.rate * max(n_words, 1)
        )

    def evidence(self, scores: np.ndarray, n_words: int) -> float:
        """Return `log1p` of a text's total segment `surprise`, ignoring segments expected by chance (E-value >= 1)."""
        return math.log1p(np.maximum(0, self.surprise(scores, n_words)).sum())


def _fit_logistic(
    evidence: np.ndarray, is_toxic: np.ndarray, ridge: float = 0.1
) -> tuple[float, float]:
    """Fit a ridge logistic regression by Newton's method and return `(slope, intercept)`."""
    inputs = np.column_stack([evidence, np.ones(len(evidence))])
    weights = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(inputs @ weights)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + ridge * np.eye(2)
        weights += np.linalg.solve(
            hessian, inputs.T @ (is_toxic - probabilities) - ridge * weights
        )
    return float(weights[0]), float(weights[1])


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    extremes: ExtremeValues
    slope: float
    intercept: float

    def assess(self, text: Column | str, max_p_value: float = 0.05) -> Column:
        """Return a struct of `score`, the probability that the whole text is toxic, and its significant `passages`.

        A passage covers the zero-based word range `[start, end)`. Its `p_value` is the probability that a clean text
        of the same length contains a segment scoring at least as high. Null and empty texts get the same score as a
        text with no lexicon matches.
        """

        def assess_segments(n_words: int, segments: list[Segment]) -> tuple:
            scores = np.array([segment.score for segment in segments])
            p_values = -np.expm1(-np.exp(-self.extremes.surprise(scores, n_words)))
            passages = [
                (*segment, p_value)
                for segment, p_value in zip(segments, p_values)
                if p_value <= max_p_value
            ]
            return (
                sigmoid(
                    self.slope * self.extremes.evidence(scores, n_words)
                    + self.intercept
                ),
                passages,
            )

        return make_text_udf(
            lambda texts: pa.array(
                [assess_segments(*result) for result in self.lexicon.scan(texts)],
                _ASSESSMENT_TYPE,
            ),
            "score double, passages array<struct<start: int, end: int, log_odds: double, p_value: double>>",
        )(text)


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per word form, with one column `n0, n1, ...` for each `cell` (fold and label pair).

    Each distinct word is counted once per text.
    """
    for chunk in chunk_text_batches(batches):
        words = Words.of(chunk["text"])
        text_word_keys = np.sort(words.text_numbers << 32 | words.codes)
        text_word_keys = text_word_keys[np.diff(text_word_keys, prepend=-1) != 0]
        counts = np.zeros((2 * _N_FOLDS, len(words.vocabulary)), np.int64)
        np.add.at(
            counts,
            (
                chunk["cell"].to_numpy()[text_word_keys >> 32],
                text_word_keys & 0xFFFFFFFF,
            ),
            1,
        )
        columns = {f"n{cell}": cell_counts for cell, cell_counts in enumerate(counts)}
        for form in _extract_word_forms(words.vocabulary):
            grouped = pa.table({"form": form, **columns}).group_by(
                "form", use_threads=False
            )
            yield from grouped.aggregate([(n, "sum") for n in columns]).rename_columns(
                ["form", *columns]
            ).to_batches()


@dataclass(frozen=True)
class LexiconRule:
    """Settings for selecting the word forms that indicate toxicity.

    The prior is a two-component mixture. Most forms are neutral and follow the overall class distribution of words.
    A fraction `telling_share` are toxic, with a pseudocount of `prior_count` at `telling_log_odds`. A form's counts
    determine the component weights, so a few occurrences suffice if they are unlikely to be due to chance. Forms must
    reach `min_log_odds`, and the model keeps the `max_forms` with the strongest evidence.
    """

    telling_share: float = 0.001
    telling_log_odds: float = 4.0
    prior_count: float = 2.0
    min_log_odds: float = 2.0
    max_forms: int = 100_000

    def _estimate(
        self, clean: Column, toxic: Column, n_clean: float, n_toxic: float
    ) -> tuple[Column, Column]:
        """Return a form's log-odds (null below `min_log_odds`) and the log-likelihood ratio of its counts.

        The ratio compares the toxic component, evaluated at its mean, with the neutral component.
        """
        base_log_odds = math.log((n_toxic + 1) / (n_clean + 1))
        p_neutral = float(sigmoid(base_log_odds))
        p_toxic = float(sigmoid(base_log_odds + self.telling_log_odds))
        evidence = toxic * math.log(p_toxic / p_neutral) + clean * math.log(
            (1 - p_toxic) / (1 - p_neutral)
        )
        p_smoothed = (toxic + self.prior_count * p_toxic) / (
            toxic + clean + self.prior_count
        )
        p_posterior = p_neutral + (p_smoothed - p_neutral) / (
            1 + F.exp(-evidence) / self.telling_share
        )
        log_odds = -F.log(1 / p_posterior - 1) - base_log_odds
        return F.when(log_odds >= self.min_log_odds, log_odds), evidence

    def lexicons(self, counts: DataFrame, totals: Sequence[int]) -> list[Lexicon]:
        """Build one lexicon per held-out fold, followed by a final lexicon trained on all folds."""
        n_words = np.reshape(totals, (_N_FOLDS, 2)) / (1 + len(STEM_LENGTHS))
        train_splits = [
            [fold for fold in range(_N_FOLDS) if fold != held_out]
            for held_out in range(_N_FOLDS + 1)
        ]
        estimates = []
        for folds in train_splits:
            clean, toxic = (
                sum(F.col(f"n{2 * fold + label}") for fold in folds) for label in (0, 1)
            )
            log_odds, evidence = self._estimate(
                clean, toxic, *n_words[folds].sum(axis=0).tolist()
            )
            estimates.append(log_odds)
        selected = (
            counts.filter(F.coalesce(*estimates).isNotNull())
            .orderBy(-evidence, "form")
            .limit(self.max_forms)
        )
        columns = (
            column.alias(f"c{i}") for i, column in enumerate([toxic, *estimates])
        )
        forms, n_toxic, *log_odds = (
            column.combine_chunks()
            for column in selected.select("form", *columns).toArrow()
        )

        # Lexicon words reduce the frequency of other words in toxic text, giving those slightly negative log-odds.
        is_word = ~np.asarray(pc.match_substring(forms, " "))
        coverage = n_toxic.to_numpy()[is_word].sum() / max(1, n_words[:, 1].sum())
        background = math.log1p(-min(max(coverage, 0.02), 0.5))
        return [
            Lexicon(
                forms.filter(scores.is_valid()),
                scores.drop_null().to_numpy(),
                background,
            )
            for scores in log_odds
        ]


def _held_out_segments(sample: DataFrame, lexicons: Sequence[Lexicon]) -> pa.Table:
    """Compute out-of-fold segment scores for each training text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            for fold in range(_N_FOLDS):
                if held_out := chunk.filter(chunk["cell"].to_numpy() // 2 == fold):
                    n_words, segments_by_text = zip(
                        *lexicons[fold].scan(held_out["text"])
                    )
                    scores = pa.array(
                        [[seg.score for seg in segs] for segs in segments_by_text],
                        pa.list_(pa.float64()),
                    )
                    yield held_out.drop_columns("text").append_column(
                        "n_words", n_words
                    ).append_column("scores", scores)

    scored = sample.mapInArrow(
        scan, "doc_id long, cell int, n_words long, scores array<double>"
    )
    return scored.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rule: LexiconRule = LexiconRule(),
    max_training_rows: int = 30_000,
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` from the text of at most `max_training_rows` documents.

    Calibration uses cross-validated scores, with duplicate texts assigned to the same fold. Null labels are ignored.
    If there are no labels, every text scores 0.5.
    """
    cell = 2 * F.pmod(F.hash("text"), F.lit(_N_FOLDS)) + (
        F.col("label").cast("int") > 0
    ).cast("int")
    labelled = docs.select("doc_id", "text").join(
        sample_labels(labels, "toxic", max_training_rows), "doc_id"
    )
    sample = labelled.select(F.col("doc_id").cast("long"), cell.alias("cell"), "text")
    count_cols = [f"n{cell}" for cell in range(2 * _N_FOLDS)]
    partial_counts = sample.mapInArrow(
        _count_forms, "form string, " + ", ".join(f"{name} long" for name in count_cols)
    )
    with StagingTables(docs.sparkSession) as staging:
        counts, totals = staging.store_measured(
            partial_counts.groupBy("form").agg(
                *(F.sum(name).alias(name) for name in count_cols)
            ),
            **{name: F.zeroifnull(F.sum(name)) for name in count_cols},
        )
        *fold_lexicons, lexicon = rule.lexicons(counts, list(totals.values()))

    rows = _held_out_segments(sample, fold_lexicons)
    is_toxic = rows["cell"].to_numpy() % 2 == 1
    n_words = rows["n_words"].to_numpy()
    scores = rows["scores"].to_numpy()
    extremes = ExtremeValues.fit(
        np.concatenate([[], *scores[~is_toxic]]),
        n_words[~is_toxic].sum(),
        rule.min_log_odds,
    )
    evidence = np.array(list(map(extremes.evidence, scores, n_words)))
    return ToxicityModel(lexicon, extremes, *_fit_logistic(evidence, is_toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `(doc_id, score, passages)` for every row, including duplicates and null IDs; see `assess`.

    The text is scored without truncation. Other columns are ignored, and empty input returns an empty result.
    """
    return docs.select("doc_id", model.assess("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )
