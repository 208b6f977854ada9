"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. An SVM that only has to
separate two related languages can concentrate its weights on the few n-grams that distinguish them.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import (
    lengths_to_bounds,
    struct_array,
    make_text_udf,
    utf8_bytes,
)
from regulars.llm.sampling import sample_labels

UNDETERMINED = "und"

# ISO 639-1 codes grouped by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayo-Polynesian": ("id", "jv", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_FEATURE_BITS = 13
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_TEXT_BATCH_SIZE = 64
_LETTER = r"\p{L}"
_SPACE = ord(" ")
# Map ASCII digits, punctuation and control characters to spaces; leave non-ASCII bytes unchanged.
_LETTER_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)

Example = tuple[np.ndarray, np.ndarray]


def _feature_blocks(texts: pa.StringArray) -> Iterator[np.ndarray]:
    """Yield batches of unit-norm features: square roots of each text's hashed 2- to 4-gram relative frequencies."""
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = texts[start : start + _TEXT_BATCH_SIZE]
        data, bounds = utf8_bytes(
            pc.binary_join_element_wise("", pc.utf8_lower(batch), "", " ")
        )
        data = _LETTER_BYTES[data]
        keep_mask = (data != _SPACE) | (np.roll(data, 1) != _SPACE)
        keep_mask[bounds[:-1]] = True
        row_offsets = np.repeat(
            np.arange(len(batch), dtype=np.uint32) << _FEATURE_BITS, np.diff(bounds)
        )[keep_mask]
        data = data[keep_mask]
        n_cells = len(batch) * _N_FEATURES
        ngrams = data.astype(np.uint32)
        counts = np.zeros(n_cells, np.float32)
        for shift in range(1, _MAX_NGRAM_LENGTH):
            ngrams = ngrams[:-1] << 8 | data[shift:]
            cell_indices = row_offsets[shift:] | (ngrams * np.uint32(0x9E3779B1)) >> (
                32 - _FEATURE_BITS
            )
            counts += np.bincount(
                cell_indices[row_offsets[shift:] == row_offsets[:-shift]],
                minlength=n_cells,
            )
        counts = counts.reshape(len(batch), -1)
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _sparse_features(texts: pa.StringArray) -> pa.Array:
    blocks = []
    for features in _feature_blocks(texts):
        rows, columns = np.nonzero(features)
        to_list_array = partial(
            pa.ListArray.from_arrays,
            lengths_to_bounds(np.count_nonzero(features, axis=1)),
        )
        values = features[rows, columns]
        blocks.append(
            struct_array(
                columns=to_list_array(columns.astype(np.int16)),
                values=to_list_array(values),
            )
        )
    return pa.concat_arrays(blocks)


def fit_svm(
    examples: Sequence[Example], targets: np.ndarray, cost: float, max_passes: int = 30
) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    The examples are sparse, unit-norm `(columns, values)` vectors. There is no bias term, as it would outweigh the
    few n-grams of a short text.
    """
    weights = np.zeros(_N_FEATURES)
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        prev_duals = duals.copy()
        for row in rng.permutation(len(examples)):
            columns, values = examples[row]
            dual = min(
                max(duals[row] + 1 - targets[row] * (weights[columns] @ values), 0),
                cost,
            )
            if dual != duals[row]:
                weights[columns] += (dual - duals[row]) * targets[row] * values
                duals[row] = dual
        if np.abs(duals - prev_duals).max() < 0.02:
            break
    return weights


@dataclass(frozen=True)
class Contest:
    """One-vs-one classifier with one SVM per pair of classes; a positive margin is a vote for the first class."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        labels: np.ndarray,
        classes: np.ndarray,
        cost: float,
    ) -> "Contest":
        svm_weights = []
        for first, second in combinations(classes, 2):
            rows = np.flatnonzero((labels == first) | (labels == second))
            svm_weights.append(
                fit_svm(
                    [examples[row] for row in rows],
                    np.where(labels[rows] == first, 1, -1),
                    cost,
                )
            )
        return cls(classes, np.array(svm_weights, np.float32).reshape(-1, _N_FEATURES))

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes for each row, and its minimum margin, which also breaks ties."""
        margins = np.full((len(features), len(self.classes), len(self.classes)), np.inf)
        first, second = np.triu_indices(len(self.classes), 1)
        # Unlike a matrix product, einsum sums each row in the same order regardless of batch size.
        margins[:, first, second] = np.einsum("rf,mf->rm", features, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        min_margins = margins.min(axis=2)
        class_indices = np.lexsort((min_margins, (margins > 0).sum(axis=2)))[:, -1]
        return (
            self.classes[class_indices],
            min_margins[np.arange(len(features)), class_indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    between_families: Contest
    within_family: Mapping[str, Contest]

    def predict(self, text: Column | str) -> Column:
        """Predict the language from the full text, returning a struct of `lang_pred` and `score`.

        The score is 0 on the decision boundary of a deciding SVM, and 0.96 when all give a full margin. The result
        is `und` with score 0 if the text is null or has no letters, or if the model had no training data.
        """
        return make_text_udf(self._predict, "lang_pred string, score double")(text)

    def _predict(self, texts: pa.StringArray) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        margins = np.zeros(len(texts))
        valid_rows = np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
        if self.within_family and len(valid_rows):
            predictions = zip(
                *map(self._decide, _feature_blocks(texts.take(valid_rows)))
            )
            languages[valid_rows], margins[valid_rows] = map(
                np.concatenate, predictions
            )
        return struct_array(
            lang_pred=pa.array(languages, pa.string()),
            score=np.tanh(2 * np.maximum(margins, 0)),
        )

    def _decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        families, margins = self.between_families.decide(features)
        languages = np.empty(len(features), object)
        for family in set(families):
            family_mask = families == family
            languages[family_mask], language_margins = self.within_family[
                family
            ].decide(features[family_mask])
            margins[family_mask] = np.minimum(margins[family_mask], language_margins)
        return languages, margins


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_training_rows: int = 4000,
    cost: float = 1.0,
) -> LanguageModel:
    """Train on `text` and `lang` of at most `max_training_rows` documents, roughly balanced across languages.

    Only their bounded-size features are collected to the driver. Rows with no id, no language or no letters are
    ignored, and the rest are deduplicated by id.
    """
    sample = docs.select("doc_id", "text").join(
        sample_labels(docs, "lang", max_training_rows, balanced=True), "doc_id"
    )
    features_udf = make_text_udf(
        _sparse_features, "columns array<short>, values array<float>"
    )
    features_df = sample.filter(F.col("text").rlike(_LETTER)).select(
        "doc_id", "label", features_udf("text").alias("features")
    )
    table = (
        features_df.dropDuplicates(["doc_id"])
        .select("doc_id", "label", "features.*")
        .toArrow()
        .sort_by("doc_id")
    )

    examples = list(zip(table["columns"].to_numpy(), table["values"].to_numpy()))
    languages = table["label"].to_numpy()
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    family_labels = np.array(
        [family_by_language.get(language, language) for language in languages], object
    )
    return LanguageModel(
        Contest.fit(examples, family_labels, np.unique(family_labels), cost),
        {
            family: Contest.fit(
                examples, languages, np.unique(languages[family_labels == family]), cost
            )
            for family in set(family_labels)
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `(doc_id, lang_pred, score)` for every row, including duplicates and null ids, using only its text."""
    return docs.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.1,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose language is identified with at least `min_score` and is in `languages`, if given.

    All columns are preserved. A model with no training data keeps every text with a letter, unless `languages` is set.
    """
    if not model.within_family and languages is None:
        return docs.filter(F.col("text").rlike(_LETTER))
    prediction = model.predict("text")
    is_allowed = (
        prediction["lang_pred"] != UNDETERMINED
        if languages is None
        else prediction["lang_pred"].isin(*languages)
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))
