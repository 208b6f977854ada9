"""Weighted source mixing by hash-threshold sampling, using only DataFrame operations.

Each source contributes some number of full passes over its documents, plus one extra copy of those whose hash is below
a threshold. The threshold is found from word count histograms by hash bucket, so documents are never sorted or shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.llm.expressions import word_count
from regulars.sources.storage import materialize
from regulars.sources.tables import create_small_table

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 100_000

_HASH_BITS = 60
_SEARCH = "source string, budget double, prefix long, wanted double"


def cyclic_weights(
    sources: Sequence[Source], cycle: Sequence[float] = (1, 2, 3)
) -> Weights:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {source: cycle[i % len(cycle)] for i, source in enumerate(sorted_sources)}


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total: Fraction, max_repeats: int
) -> dict[Source, Fraction]:
    """Allocate `total` by weight, capping each source at `max_repeats` times its size and redistributing the excess."""
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            total * active_weights[source] / remaining_weight,
            Fraction(max_repeats * sizes[source]),
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def _sampling_hash(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), doc_id.cast("long")), 64 - _HASH_BITS
    )


def _find_boundary_buckets(
    sizes: DataFrame, searches: DataFrame, prefix_shift: int, bucket_shift: int
) -> DataFrame:
    """Find the sub-bucket of each search's `prefix` in which the cumulative word count reaches `wanted`."""
    in_prefix = sizes["source"].eqNullSafe(searches["source"]) & (
        F.shiftright("draw", prefix_shift) == F.col("prefix")
    )
    histogram = (
        sizes.filter(F.col("size") > 0)
        .join(F.broadcast(searches), in_prefix)
        .groupBy(
            searches["source"],
            "budget",
            "wanted",
            F.shiftright("draw", bucket_shift).alias("bucket"),
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    words_before = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    ) - F.col("words")
    missing = F.col("missing")
    return histogram.withColumn("missing", F.col("wanted") - words_before).filter(
        (missing > 0) & (missing <= F.col("words"))
    )


def _find_hash_thresholds(
    sizes: DataFrame,
    target_words: Mapping[tuple[Source, float], float],
    bucket_bits: int,
) -> dict:
    """Find, for each source and budget, the hash threshold whose sample is closest to the target word count."""
    thresholds = dict.fromkeys(target_words, 0)
    prefix_shift = _HASH_BITS
    searches = [
        (*key, 0, n_words) for key, n_words in target_words.items() if n_words > 0
    ]
    while searches:
        bucket_shift = max(0, prefix_shift - bucket_bits)
        boundaries = _find_boundary_buckets(
            sizes,
            create_small_table(sizes.sparkSession, searches, _SEARCH),
            prefix_shift,
            bucket_shift,
        )
        searches, prefix_shift = [], bucket_shift
        for row in boundaries.collect():
            if row.lowest == row.highest:
                thresholds[row.source, row.budget] = row.lowest + (
                    2 * row.missing >= row.words
                )
            else:
                searches.append((row.source, row.budget, row.bucket, row.missing))
    return thresholds


@dataclass(frozen=True)
class Mixture:
    """Sampling plan giving each document's copy count per budget. Each mix is a subset of those with larger budgets.

    `quotas` has one row per source and budget, so its size is bounded by `MAX_SOURCES` and it is broadcast.
    """

    sizes: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def _with_copies(self, df: DataFrame, budget: float | None) -> DataFrame:
        """Wrap each row in a `row` struct and add its source's quota and its number of `copies`."""
        budget = max(self.budgets) if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(
                f"the mixture was planned for the budgets {self.budgets}, not for {budget}"
            )
        quotas = F.broadcast(self.quotas.filter(F.col("budget") == budget))
        same_source = F.col("row.source").cast("string").eqNullSafe(F.col("source"))
        extra_copy = (
            _sampling_hash(F.col("row.doc_id"), self.seed) < F.col("threshold")
        ).cast("int")
        joined = df.select(F.struct("*").alias("row")).join(quotas, same_source)
        return joined.withColumn("copies", F.col("passes") + extra_copy)

    def report(self, budget: float | None = None) -> DataFrame:
        """Return each document's `size`, its source's size and `target`, and its sampled words and `copies`."""
        sampled_words = (F.col("copies") * F.col("row.size")).alias("taken")
        df = self._with_copies(self.sizes, budget)
        return df.select(
            "row.doc_id",
            "row.size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "row.source",
        )

    def apply(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Return one row per sampled copy of each document, with all columns. Defaults to the largest budget."""
        repeated = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return self._with_copies(docs, budget).select("row", repeated).select("row.*")


def plan_mixture(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights] = cyclic_weights,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
    bucket_bits: int = 10,
) -> Mixture:
    """Plan a mix of whole documents for each budget, given as a fraction of the total word count of `docs`.

    `weights` maps sources to weights, or is a callable that builds the mapping from the sources found. Sources without
    a weight are excluded. Each source's sampled word count is within half a document of its target.

    Null is treated as a separate source. Null and empty texts have size 0, and long texts are counted in full. Rows
    that share an id, including null, are all counted and sampled equally often. Empty input produces an empty mix.
    Raises `ValueError` if there are more than `MAX_SOURCES` sources.
    """
    sizes = docs.select(
        "doc_id", F.col("source").cast("string"), word_count("text").alias("size")
    )
    sizes = materialize(sizes).withColumn("draw", _sampling_hash(F.col("doc_id"), seed))
    totals = dict(sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    weights, budgets = weights(list(totals)) if callable(weights) else weights, tuple(
        map(float, budgets)
    )
    n_words = sum(totals.values())
    targets = {
        (source, budget): target
        for budget in budgets
        for source, target in compute_capped_targets(
            totals, weights, Fraction(budget) * n_words, max_repeats
        ).items()
    }
    target_splits = {
        key: divmod(target, max(1, totals[key[0]])) for key, target in targets.items()
    }
    thresholds = _find_hash_thresholds(
        sizes,
        {key: float(remainder) for key, (_, remainder) in target_splits.items()},
        bucket_bits,
    )
    quotas = create_small_table(
        docs.sparkSession,
        [
            (
                *key,
                totals[key[0]],
                float(target),
                target_splits[key][0],
                thresholds[key],
            )
            for key, target in targets.items()
        ],
        "source string, budget double, source_size long, target double, passes int, threshold long",
    )
    return Mixture(sizes, quotas, budgets, seed)
