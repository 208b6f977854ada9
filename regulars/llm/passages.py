"""Detect and remove exact and near-duplicate passages that occur in a lower-id document or earlier in the same one.

Every short word n-gram is a seed. Each seed is joined to its first occurrence in the corpus, which keeps the join
linear however many documents share a passage. The matches for each document pair are chained, and only the words
around a chain are fetched for alignment.

As the corpus grows, a short n-gram is more likely to first occur in an unrelated document, masking the true source.
Two longer n-gram sizes are therefore used as seeds too. Middle seeds fit between edits but are too long to match by
chance, and a long seed can only first occur in a document that contains most of a passage. A longer n-gram can repeat
only if all of its short seeds do, so it is hashed only at those positions.

N-grams of the minimum passage length are also matched. Their first occurrence is itself a valid source, so an earlier
partial match can never mask an exact duplicate.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.llm.batches import (
    CHUNK_BYTES,
    lengths_to_bounds,
    group_bounds,
    packed,
    concat_ranges,
    run_sums,
    slice_by_weight,
    struct_array,
    make_text_udf,
    utf8_bytes,
    rebatch_by_group,
)
from regulars.llm.chaining import (
    Anchor,
    align_chain,
    chain_pairs,
    prefix_lcs_lengths,
    merge_matches,
    find_exact_extensions,
)
from regulars.llm.groups import StagingTables, find_hot_keys
from regulars.llm.occurrences import (
    Seeds,
    find_packed_runs,
    repeated_runs,
    unpack_runs,
    explode_runs,
)
from regulars.llm.words import IS_SPACE, argsort_hashes, hash_words, mix

_CODE = np.dtype("<u4")
# The low byte of a word hash. Equal words have equal sketches, so candidates can be rejected with a quarter of the data.
_SKETCH = np.dtype("u1")
_ENDLESS = np.iinfo(np.int64).max
# There is one seed per word, so seeds are hash-partitioned and matched with only one partition on disk at a time.
_SLICES = 3
# Spurious matches grow faster than the corpus, so each pass fetches sketches for only this fraction of the corpus size.
_SKETCH_SHARE = 0.5
# Hashing makes many passes over the text, so use chunks small enough for their arrays to stay in the CPU cache.
_PIECE_BYTES = 256 << 10
_MATCH = ["source_doc_id", "place", "source_place", "length", "is_exact"]
_CHAINS = "doc_id long, source_doc_id long, start int, end int, source_start int, source_end int, anchors array<int>"
_PASSAGES = "doc_id long, source_doc_id long, start int, end int, source_start int, source_end int, identity double"


def _build_span_batch(
    pairs: pa.RecordBatch,
    row_indices: ArrayLike,
    spans: ArrayLike,
    **extra_columns: pa.Array,
) -> pa.RecordBatch:
    ids = {
        name: pairs[name].take(pa.array(row_indices, pa.int32()))
        for name in ("doc_id", "source_doc_id")
    }
    return pa.record_batch(
        ids
        | dict(zip(Anchor._fields, np.array(spans, np.int32).reshape(-1, 4).T))
        | extra_columns
    )


def _apply_in_chunks(
    compute: Callable[[pa.StringArray], pa.Array], texts: pa.StringArray
) -> pa.Array:
    chunks = slice_by_weight(pc.binary_length(texts).to_numpy(), _PIECE_BYTES)
    return pa.concat_arrays(
        [compute(texts[chunk]) for chunk in chunks] or [compute(texts)]
    )


def _group_numbers(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    sizes = np.diff(group_bounds(batch, keys))
    return np.repeat(np.arange(len(sizes)), sizes)


def _is_covered(
    starts: np.ndarray,
    ends: np.ndarray,
    cover_starts: np.ndarray,
    cover_ends: np.ndarray,
) -> np.ndarray:
    """Return whether each span is contained in the union of the covering spans, which must be sorted by start."""
    gap_starts = np.append(-1, np.maximum.accumulate(cover_ends))
    gap_ends = np.append(cover_starts, _ENDLESS)
    is_gap = gap_starts < gap_ends
    return (
        gap_starts[is_gap][np.searchsorted(gap_ends[is_gap], starts, "right")] >= ends
    )


def _count_prior_occurrences(
    group_ids: np.ndarray,
    values: np.ndarray,
    positions: np.ndarray,
    max_step: int = _ENDLESS,
    reset_interval: int = _ENDLESS,
) -> np.ndarray:
    """For each row, count the preceding rows with the same group and value, stopping at any gap over `max_step`.

    Rows must be sorted by group. For evenly spaced rows, the count resets at least every `reset_interval` positions.
    """
    order = argsort_hashes(values)
    counts = np.zeros(len(values), np.int64)
    steps = np.diff(positions[order], prepend=0)
    is_first = (values[order] != np.roll(values[order], 1)) | (
        np.diff(group_ids[order], prepend=-1) != 0
    )
    is_first |= steps > max_step
    index_in_run = (
        np.arange(len(order)) - np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    )
    counts[order] = index_in_run % (reset_interval // np.clip(steps, 1, reset_interval))
    return counts


@dataclass(frozen=True)
class PassageSearch:
    """Parameters and batch-level steps of the seed-chain-align search for duplicate passages.

    A passage has at least `min_words` words, and at least a `min_identity` fraction of them align with its source.
    Seeds are n-grams of `seed_words`, `2 * seed_words` and `long_seed_words` words. Matches on the same diagonal are
    merged if they are less than `max_step` apart. `gap_cost` is the penalty per word that a chain skips.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    max_step: int = 12
    gap_cost: float = 0.1

    def __post_init__(self) -> None:
        if not 0 < self.seed_words <= self.long_seed_words < self.min_words:
            raise ValueError(
                "max_step must be 2 or more, and leave room for a seed in the shortest passage"
            )

    @property
    def long_seed_words(self) -> int:
        return self.min_words - self.max_step + 1

    @property
    def margin(self) -> int:
        return self.min_words + self.seed_words

    @property
    def derived_kinds(self) -> dict[str, int]:
        """The length in words of each kind of seed derived from repeated short seeds."""
        return {
            "numbered_seed": self.seed_words,
            "middle_seed": min(2 * self.seed_words, self.long_seed_words),
            "long_seed": self.long_seed_words,
            "exact_seed": self.min_words,
        }

    def seeds(self, texts: pa.StringArray, part: int = 0, n_parts: int = 1) -> pa.Array:
        """Return a list of `(seed, place)` per text for the short seeds in hash partition `part`."""
        hashes, word_bounds = hash_words(texts)
        n_words = len(hashes)
        padded = np.pad(hashes, (0, self.seed_words))
        ngram_hashes = reduce(
            mix,
            (padded[i : i + n_words] for i in range(self.seed_words)),
            np.zeros(n_words, np.uint64),
        )
        starts = concat_ranges(
            word_bounds[:-1], np.maximum(np.diff(word_bounds) - self.seed_words + 1, 0)
        )
        starts = starts[ngram_hashes[starts].astype(np.uint32) % n_parts == part]
        bounds = np.searchsorted(starts, word_bounds)
        positions = starts - np.repeat(word_bounds[:-1], np.diff(bounds))
        seed_structs = struct_array(
            seed=ngram_hashes[starts].view(np.int64), place=positions.astype(np.int32)
        )
        return pa.ListArray.from_arrays(bounds, seed_structs)

    def short_seeds(self, docs: pa.Table, part: int, n_parts: int) -> Seeds:
        """Return the short seeds of `docs` that fall in hash partition `part`."""
        docs = docs.sort_by("doc_id")
        texts = docs["text"].cast(pa.string()).combine_chunks()
        seed_lists = _apply_in_chunks(
            partial(self.seeds, part=part, n_parts=n_parts), texts
        )
        seeds, positions = (
            column.to_numpy() for column in seed_lists.flatten().flatten()
        )
        return (
            seeds,
            np.repeat(docs["doc_id"].to_numpy(), seed_lists.value_lengths().to_numpy()),
            positions,
        )

    def derived_seeds(self, packed_runs: pa.Table, kind: str) -> Seeds:
        """Derive seeds of the given kind from a block's packed runs of repeated short seeds, wherever they can repeat.

        The n-th repeat of a seed within a text also becomes a distinct seed; otherwise periodic text could never form
        a chain. Longer seeds are numbered only where they overlap their repeats, so each periodic region is matched to
        its own source. Their numbering resets every `min_words` words so that a short source can match repeatedly.
        Exact seeds are never numbered, because each must match every identical seed.
        """
        runs = unpack_runs(packed_runs).sort_by(
            [("doc_id", "ascending"), ("place", "ascending")]
        )
        sizes = runs["n_seeds"].to_numpy()
        n_words = self.derived_kinds[kind]
        doc_ids, source_ids = (
            np.repeat(runs[name].to_numpy(), sizes)
            for name in ("doc_id", "source_doc_id")
        )
        positions, source_positions = (
            concat_ranges(runs[name].to_numpy(), sizes)
            for name in ("place", "source_place")
        )
        seeds = reduce(
            mix, (source_ids, source_positions), np.zeros(len(positions), np.uint64)
        )
        doc_indices = np.cumsum(np.diff(doc_ids, prepend=doc_ids[:1]) != 0)
        last_offset = n_words - self.seed_words
        is_valid = (np.roll(doc_indices, -last_offset) == doc_indices) & (
            np.roll(positions, -last_offset) == positions + last_offset
        )
        shifted_seeds = (
            np.roll(seeds, -offset)
            for offset in (*range(0, last_offset, self.seed_words), last_offset)
        )
        hashes = reduce(mix, shifted_seeds, is_valid.astype(np.uint64))
        if kind == "numbered_seed":
            prior_counts = _count_prior_occurrences(doc_indices, hashes, positions)
            hashes = mix(hashes, prior_counts)
            is_valid = prior_counts > 0
        elif kind != "exact_seed":
            hashes = mix(
                hashes,
                _count_prior_occurrences(
                    doc_indices, hashes, positions, n_words, self.min_words
                ),
            )
        return (
            hashes[is_valid].view(np.int64),
            doc_ids[is_valid],
            positions[is_valid].astype(np.int32),
        )

    def _exact_runs(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_indices: np.ndarray,
        exact_rows: np.ndarray,
    ) -> np.ndarray:
        """Return the `exact_rows` whose runs cover additional words of their document, sorted by start."""
        exact_rows = exact_rows[np.argsort(starts[exact_rows], kind="stable")]
        selected = []
        covered_end = -1
        is_last = np.diff(doc_indices[exact_rows], append=-1) != 0
        next_starts = np.where(is_last, _ENDLESS, np.roll(starts[exact_rows], -1))
        for row, end, next_start in zip(
            exact_rows.tolist(), ends[exact_rows].tolist(), next_starts.tolist()
        ):
            if next_start > covered_end:
                selected.append(row)
                covered_end = end
        return np.array(selected, np.int64)

    def _chains_of(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Build chains from a batch that contains all the matches for each of its documents.

        Each exact duplicate is also emitted as a separate span without anchors. Short chains that could only extend
        over words already covered by exact duplicates are dropped as redundant.
        """
        doc_indices = _group_numbers(batch, "doc_id")
        pair_indices = _group_numbers(batch, "doc_id", "source_doc_id")
        matches = np.column_stack(
            [batch[name] for name in ("place", "source_place", "length")]
        ).astype(np.int64)
        # Offset positions per document so that spans from different documents never overlap.
        doc_offsets = doc_indices << 32
        is_used = batch["is_exact"].to_numpy() == 0
        starts = doc_offsets + matches[:, 0]
        n_words = matches[:, 2] + self.seed_words - 1
        exact_rows = self._exact_runs(
            starts, starts + n_words, doc_indices, np.flatnonzero(~is_used)
        )
        spans = np.repeat(matches[exact_rows, :2], 2, axis=1) + np.outer(
            n_words[exact_rows], [0, 1, 0, 1]
        )
        yield _build_span_batch(
            batch,
            exact_rows,
            spans,
            anchors=pa.array([[]] * len(exact_rows), pa.list_(pa.int32())),
        )

        is_used[exact_rows] = True
        anchor_pairs, anchors = merge_matches(
            pair_indices[is_used], matches[is_used], self.max_step
        )
        order, sizes = chain_pairs(
            anchor_pairs, anchors, self.seed_words - 1, self.gap_cost, self.min_words
        )
        anchors, chain_offsets = anchors[order], lengths_to_bounds(sizes)[:-1]
        pair_rows = np.searchsorted(pair_indices, anchor_pairs[chain_offsets])
        spans = np.maximum(anchors[chain_offsets] - self.margin, 0)
        spans[:, 1::2] = anchors[chain_offsets + sizes - 1, 1::2] + self.margin
        is_short = (
            anchors[chain_offsets + sizes - 1, 1] - anchors[chain_offsets, 0]
            <= self.seed_words
        )
        is_covered = _is_covered(
            *(doc_offsets[pair_rows] + spans[:, :2].T),
            starts[exact_rows],
            starts[exact_rows] + n_words[exact_rows],
        )
        pair_rows, spans, chain_offsets, sizes = (
            x[~(is_short & is_covered)]
            for x in (pair_rows, spans, chain_offsets, sizes)
        )
        positions = (
            anchors[concat_ranges(chain_offsets, sizes)].astype(np.int32).ravel()
        )
        yield _build_span_batch(
            batch,
            pair_rows,
            spans,
            anchors=pa.ListArray.from_arrays(4 * lengths_to_bounds(sizes), positions),
        )

    def chains(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the chains for each document pair with the word ranges to fetch: the chain's span plus a margin."""
        for batch in rebatch_by_group(batches, ["doc_id"]):
            yield from self._chains_of(batch)

    def _may_align(self, chains: pa.RecordBatch) -> np.ndarray:
        """Return False for isolated short matches whose sketches rule out a passage, as with most spurious matches.

        A passage must include its match and span at least `min_words` words. A `min_identity` fraction of those words
        must occur in the source in the same order and on the same side of the match.
        """
        anchors = chains["anchors"].flatten().to_numpy().reshape(-1, 4)
        width = self.margin + self.seed_words
        lengths = np.arange(width + 1)

        def iter_context_windows(
            prefix: str, centres: np.ndarray
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            """Yield the `width` words left (reversed) and then right of each match, with the in-bounds word count."""
            data, bounds = utf8_bytes(chains[f"{prefix}words"].cast(pa.binary()))
            windows = sliding_window_view(np.pad(data, width), width)
            centres = bounds[:-1] + centres - chains[f"{prefix}start"].to_numpy()
            yield windows[centres].T[::-1].copy(), centres - bounds[:-1]
            yield windows[centres + width].T.copy(), bounds[1:] - centres

        min_matches = np.float32(self.min_identity * lengths)[:, None]
        left_scores, right_scores = (
            np.where(
                lengths[:, None] <= n_valid,
                prefix_lcs_lengths(text, source) - min_matches,
                -np.inf,
            )
            for (text, n_valid), (source, _) in zip(
                iter_context_windows("", anchors[:, 0]),
                iter_context_windows("source_", anchors[:, 2]),
            )
        )
        right_suffix_max = np.maximum.accumulate(right_scores[::-1])[::-1]
        return (
            left_scores + right_suffix_max[np.maximum(self.min_words - lengths, 0)]
        ).max(axis=0) > -0.01

    def promising(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the isolated short matches that pass the sketch prefilter."""
        for chains in batches:
            yield chains.drop_columns(["words", "source_words"]).filter(
                self._may_align(chains)
            )

    def _align_plain(
        self, chains: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Align the single-anchor chains that extend without edits. Return their passages and the remaining chains."""
        anchors = chains["anchors"].flatten().to_numpy().reshape(-1, 4)
        offsets = np.arange(self.margin + 1)
        lengths = anchors[:, 1] - anchors[:, 0]

        def iter_segments(
            prefix: str, starts: np.ndarray, fill_value: int
        ) -> Iterator[np.ndarray]:
            """Yield the anchor words, then the left (reversed) and right context of each anchor."""
            data, bounds = utf8_bytes(chains[f"{prefix}words"].cast(pa.binary()))
            words = data.view(_CODE)
            bounds = bounds // _CODE.itemsize
            starts = bounds[:-1] + starts - chains[f"{prefix}start"].to_numpy()
            ends = starts + lengths
            windows = sliding_window_view(np.pad(words, len(offsets)), len(offsets))
            yield words[concat_ranges(starts, lengths)]
            yield np.where(
                offsets < (starts - bounds[:-1])[:, None],
                windows[starts, ::-1],
                np.int64(fill_value),
            )
            yield np.where(
                offsets < (bounds[1:] - ends)[:, None],
                windows[ends + len(offsets)],
                np.int64(fill_value),
            )

        anchor_words, *contexts = zip(
            iter_segments("", anchors[:, 0], -1),
            iter_segments("source_", anchors[:, 2], -2),
        )
        (n_left, stops_left), (n_right, stops_right) = (
            find_exact_extensions(*sides, self.min_identity) for sides in contexts
        )
        is_resolved = stops_left & stops_right
        n_words = n_left + lengths + n_right
        identities = (
            1
            - run_sums(np.not_equal(*anchor_words), lengths_to_bounds(lengths))
            / n_words
        )
        rows = np.flatnonzero(
            is_resolved
            & (identities >= self.min_identity)
            & (n_words >= self.min_words)
        )
        spans = anchors + np.column_stack([-n_left, n_right, -n_left, n_right])
        return _build_span_batch(
            chains, rows, spans[rows], identity=pa.array(identities[rows])
        ), chains.filter(~is_resolved)

    def _align_each(self, chains: pa.RecordBatch) -> pa.RecordBatch:
        rows, spans, identities = [], [], []
        offsets = np.repeat(
            np.column_stack([chains["start"], chains["source_start"]]), 2, axis=1
        )
        counts = chains["anchors"].value_lengths().to_numpy() // 4
        anchors = chains["anchors"].flatten().to_numpy().reshape(-1, 4) - np.repeat(
            offsets, counts, axis=0
        )
        anchors = map(Anchor._make, anchors.tolist())
        word_columns = (
            chains[name].to_numpy(zero_copy_only=False)
            for name in ("words", "source_words")
        )
        for row, (offset, count, *buffers) in enumerate(
            zip(offsets.tolist(), counts.tolist(), *word_columns)
        ):
            text, source = (np.frombuffer(words, _CODE) for words in buffers)
            for span, identity in align_chain(
                list(islice(anchors, count)), text, source, self.min_identity
            ):
                if span.end - span.start >= self.min_words:
                    rows.append(row)
                    spans.append(Anchor._make(map(add, offset, span)))
                    identities.append(identity)
        return _build_span_batch(
            chains, rows, spans, identity=pa.array(identities, pa.float64())
        )

    def passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Align each chain on its fetched words and yield the resulting passages."""
        for batch in batches:
            for chunk in slice_by_weight(
                pc.binary_length(batch["words"]).to_numpy(), CHUNK_BYTES
            ):
                chains = batch[chunk]
                is_single_anchor = chains["anchors"].value_lengths().to_numpy() == len(
                    Anchor._fields
                )
                aligned, remaining = self._align_plain(chains.filter(is_single_anchor))
                yield pa.concat_batches(
                    [
                        aligned,
                        *map(
                            self._align_each,
                            (remaining, chains.filter(~is_single_anchor)),
                        ),
                    ]
                )


def _word_codes(texts: pa.StringArray, code: np.dtype) -> pa.Array:
    hashes, bounds = hash_words(texts)
    return packed(hashes.astype(code), bounds)


def _encode_texts(texts: DataFrame, code: np.dtype) -> DataFrame:
    """Encode each text as `codes`, one hash of dtype `code` per word, so that Spark can slice out any word range."""
    encode_udf = make_text_udf(
        partial(_apply_in_chunks, partial(_word_codes, code=code)), "binary"
    )
    return texts.select("doc_id", encode_udf("text").alias("codes"))


def _slice_codes(code: np.dtype, prefix: str = "") -> Column:
    start = F.col(f"{prefix}start")
    end = F.col(f"{prefix}end")
    return F.substr("codes", code.itemsize * start + 1, code.itemsize * (end - start))


def _find_seed_matches(
    texts: DataFrame, n_bytes: int, search: PassageSearch, stages: StagingTables
) -> DataFrame:
    """Return match runs for all seed kinds, grouped by document and source. `length` counts the short seeds in a run.

    Seed kinds are matched sequentially, so only one kind's shuffle files are on disk at a time.
    """

    def select_repeats(runs: DataFrame, n_words: int) -> DataFrame:
        min_source_words = max(n_words, int(search.min_identity * search.min_words))
        is_separated = F.col("place") - F.col("source_place") >= min_source_words
        is_after_source = (F.col("doc_id") > F.col("source_doc_id")) | is_separated
        length = F.col("n_seeds") + (n_words - search.seed_words)
        is_exact = F.lit(int(n_words == search.min_words))
        return (
            runs.filter(is_after_source)
            .withColumns({"length": length, "is_exact": is_exact})
            .select("doc_id", *_MATCH)
        )

    seed_extractors = [
        partial(search.short_seeds, part=part, n_parts=_SLICES)
        for part in range(_SLICES)
    ]
    packed_runs = find_packed_runs(texts, seed_extractors, n_bytes, stages)
    matches = [
        select_repeats(
            repeated_runs(
                packed_runs, [partial(search.derived_seeds, kind=kind)], n_bytes, stages
            ),
            n_words,
        )
        for kind, n_words in search.derived_kinds.items()
    ]
    return (
        reduce(
            DataFrame.unionByName,
            matches,
            select_repeats(explode_runs(packed_runs), search.seed_words),
        )
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "source_doc_id")
    )


def _drop_spurious_matches(
    chains: DataFrame,
    texts: DataFrame,
    n_bytes: int,
    search: PassageSearch,
    stages: StagingTables,
) -> DataFrame:
    """Drop the isolated short matches that cannot be aligned, using sketches of only one byte per word."""
    is_isolated = (F.size("anchors") == len(Anchor._fields)) & (
        F.get("anchors", 1) - F.get("anchors", 0) <= search.seed_words
    )
    isolated = chains.filter(is_isolated)
    candidates = chains.filter(~is_isolated)
    if not (n_isolated := isolated.count()):
        return candidates
    sketches = stages.store(_encode_texts(texts, _SKETCH))
    hot_sources = find_hot_keys(isolated, "source_doc_id", n_isolated)
    n_parts = math.ceil(
        n_isolated
        * (2 * search.margin + search.seed_words)
        / (_SKETCH_SHARE * n_bytes + CHUNK_BYTES)
    )
    for part in range(n_parts):
        partition = isolated.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(n_parts)) == part
        )
        with_sketches = (
            hot_sources.join(
                partition, sketches.withColumnRenamed("doc_id", "source_doc_id")
            )
            .select(
                *chains.columns, _slice_codes(_SKETCH, "source_").alias("source_words")
            )
            .join(sketches.hint("shuffle_hash"), "doc_id")
            .select(
                *chains.columns, "source_words", _slice_codes(_SKETCH).alias("words")
            )
        )
        candidates = candidates.unionByName(
            stages.store(with_sketches.mapInArrow(search.promising, _CHAINS))
        )
    return candidates


def _with_words(chains: DataFrame, n_chains: int, texts: DataFrame) -> DataFrame:
    """Add each chain's word hashes as `words` and `source_words`, in a single join that never shuffles raw text."""
    prefixes = ("", "source_")
    word_ranges = [
        F.struct(
            F.lit(prefix).alias("side"),
            *(F.col(prefix + name).alias(name) for name in ("doc_id", "start", "end")),
        )
        for prefix in prefixes
    ]
    lookups = chains.select(
        F.struct("*").alias("chain"), F.inline(F.array(*word_ranges))
    )
    return (
        find_hot_keys(lookups, "doc_id", len(prefixes) * n_chains)
        .join(lookups, _encode_texts(texts, _CODE))
        .select("chain.*", "side", _slice_codes(_CODE).alias("cut"))
        .groupBy(*chains.columns)
        .agg(
            *(
                F.max(F.when(F.col("side") == prefix, F.col("cut"))).alias(
                    f"{prefix}words"
                )
                for prefix in prefixes
            )
        )
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another from the same source, e.g. when an unchained match is aligned again."""
    order = ("start", F.desc("end"), F.desc("identity"), "source_start", "source_end")
    preceding_rows = (
        Window.partitionBy("doc_id", "source_doc_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reached", F.max("end").over(preceding_rows))
        .filter("end > nvl(reached, 0)")
        .drop("reached")
    )


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return non-null `(doc_id, text)` rows with the maximum text per id. Skip that shuffle if the ids are unique."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    if (
        docs.groupBy("doc_id")
        .agg(F.count("doc_id").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .isEmpty()
    ):
        return texts
    return texts.groupBy("doc_id").agg(F.max("text").alias("text"))


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return `(doc_id, source_doc_id, start, end, source_start, source_end, identity)` for each repeated passage.

    Positions are zero-based word offsets with exclusive ends. The source is the earliest document that contains the
    passage's seeds, and passages may overlap. A document that repeats itself is its own source. The result covers every
    sequence of `search.min_words` words that has already occurred in full, in the same document or an earlier one.

    An edited passage is compared with its source if they share a seed of any length that no earlier text contains.

    Texts are never truncated. Null texts, empty texts and rows with a null id are skipped. Duplicate ids are reduced
    to one row with the lexicographically greatest text. Other columns are ignored, and empty input gives an empty
    result.
    """
    spark = docs.sparkSession
    texts = _deduplicate_by_doc_id(docs)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    with StagingTables(spark) as stages:
        with StagingTables(spark) as filter_stages:
            with StagingTables(spark) as match_stages:
                matches = _find_seed_matches(texts, n_bytes, search, match_stages)
                raw_chains = filter_stages.store(
                    matches.mapInArrow(search.chains, _CHAINS)
                )
            candidates = _drop_spurious_matches(
                raw_chains, texts, n_bytes, search, filter_stages
            )
            chains, metrics = stages.store_measured(candidates, n=F.count("*"))
        is_exact = F.size("anchors") == 0
        chains_with_words = _with_words(chains.filter(~is_exact), metrics["n"], texts)
        # Consecutive copies align as one passage that overlaps its source, so require a full first copy before it.
        is_separated = F.col("start") >= F.least(
            "source_end", F.col("source_start") + search.min_words
        )
        is_after_source = (F.col("doc_id") > F.col("source_doc_id")) | is_separated
        aligned = stages.store(
            _drop_nested_passages(
                chains_with_words.mapInArrow(search.passages, _PASSAGES).filter(
                    is_after_source
                )
            )
        )
        exact = (
            chains.filter(is_exact).drop("anchors").withColumn("identity", F.lit(1.0))
        )
        is_contained = F.expr(
            "exact.doc_id = aligned.doc_id AND exact.start >= aligned.start AND exact.end <= aligned.end"
        )
        uncovered = exact.alias("exact").join(
            aligned.alias("aligned").hint("shuffle_hash"), is_contained, "left_anti"
        )
        return StagingTables(spark).store(aligned.unionByName(uncovered))


def _remove_word_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """Remove the words in `spans` and their trailing whitespace. Return the new text and the removed word count."""
    data = np.frombuffer(text, np.uint8)
    starts = np.flatnonzero(np.diff(IS_SPACE[data].view(np.int8), prepend=1) < 0)
    keep_mask = np.ones(len(starts) + 1, bool)
    for span in spans:
        keep_mask[span["start"] + 1 : span["end"] + 1] = False
    return (
        data[
            np.repeat(keep_mask, np.diff(starts, prepend=0, append=len(data)))
        ].tobytes(),
        len(keep_mask) - keep_mask.sum(),
    )


def _remove_word_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = [None] * len(texts)
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(texts.is_valid()):
        cleaned_texts[row], n_removed[row] = _remove_word_spans(
            texts[row].as_buffer(), spans[row].as_py()
        )
    return struct_array(text=pa.array(cleaned_texts, pa.string()), n_removed=n_removed)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove repeated passages from each text, keeping the first occurrence and all rows and columns of `docs`.

    Adds `n_removed_words` and `source_doc_ids`, overwriting any columns with those names. A null text stays null.
    """
    spans = passages.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"),
        F.sort_array(F.collect_set("source_doc_id")).alias("ids"),
    )
    affected_text = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    updated_row = (
        F.col("row")
        .withField("text", F.coalesce("cut.text", "row.text"))
        .withField("n_removed_words", F.col("cut.n_removed"))
        .withField("source_doc_ids", F.nvl("ids", F.array().cast("array<long>")))
    )
    return (
        docs.select(F.struct("*").alias("row"))
        # Avoid a broadcast: the spans grow with the corpus and need far more memory than Spark's file-based estimate.
        .join(
            spans.hint("shuffle_hash"), F.col("row.doc_id") == F.col("doc_id"), "left"
        )
        .withColumn(
            "cut",
            F.arrow_udf(_remove_word_spans_batch, "text string, n_removed long")(
                affected_text, "spans"
            ),
        )
        .select(updated_row.alias("row"))
        .select("row.*")
    )
