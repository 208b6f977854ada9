"""Near-duplicate document detection using SimHash and bit-sliced Hamming distance.

Fingerprints within a small Hamming distance match on whole blocks of bits (Manku, Jain and Das Sarma, 2007), so only
those in the same bucket are compared. They are stored as bit planes: one machine word holds one bit of 64 fingerprints.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import (
    group_bounds,
    concat_ranges,
    slice_by_weight,
    make_text_udf,
    utf8_bytes,
    rebatch_by_group,
)
from regulars.llm.components import connected_components, union_sets
from regulars.llm.groups import find_hot_keys, filter_shared_buckets, tile_count
from regulars.sources.storage import Scratch, materialize

HASH_SEED = 42

_BUCKET_ROWS = 1024
_MAX_TABLES = 64
_BLOCK_BATCH_SIZE = 1 << 14
_PLANES_BETWEEN_CHECKS = 8
_ALL_BITS_MASK = np.uint64(2**64 - 1)
_LOW_LANE_MASKS = np.array([2**lane - 1 for lane in range(65)], np.uint64)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each integer into a row of bits, least significant first."""
    return np.unpackbits(
        words.view(np.uint8).reshape(-1, words.itemsize), axis=1, bitorder="little"
    )


def _shingle_hashes(
    texts: pa.StringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes and the shingle count per text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(trimmed)
    data, word_bounds = utf8_bytes(
        pc.binary_join_element_wise(word_lists.flatten(), "", " ")
    )
    n_words = word_lists.value_lengths().to_numpy()
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(pc.binary_length(trimmed).to_numpy() > 0, n_words - widths + 1, 0)
    first_words = concat_ranges(word_lists.offsets.to_numpy()[:-1], counts)
    starts = word_bounds[first_words]
    ends = word_bounds[first_words + np.repeat(widths, counts)] - 1
    shingles = map(data.tobytes().__getitem__, map(slice, starts.data, ends.data))
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(first_words),
        ),
        counts,
    )


def _compute_fingerprints(texts: pa.StringArray, shingle_words: int) -> pa.Array:
    hashes, counts = _shingle_hashes(texts, shingle_words)
    bin_offsets = np.repeat(256 * np.arange(len(texts)), counts)
    byte_bits = _unpack_bits(np.arange(256, dtype=np.uint8)).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
        ).view(np.int64)
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in the XXH64 of more than half the shingles.

    ASCII letters are lowercased first. A text with fewer than `shingle_words` words is treated as one shingle. Null
    texts and texts with no words hash to 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


class BitPlanes:
    """Bit-sliced fingerprints: `planes[bit, block]` holds the given bit of the 64 fingerprints in a block."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        columns = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).T
        self.planes = np.ascontiguousarray(
            np.packbits(columns, axis=1, bitorder="little")
        ).view(np.uint64)

    def close_pairs(
        self, starts: np.ndarray, stops: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of row pairs `(i, j)` within Hamming distance `radius`, where `starts[i] <= j < stops[i]`."""
        n_blocks = np.where(starts < stops, (stops + 63) // 64 - starts // 64, 0)
        for span in slice_by_weight(n_blocks, _BLOCK_BATCH_SIZE):
            rows = np.repeat(np.arange(span.start, span.stop), n_blocks[span])
            blocks = concat_ranges(starts[span] // 64, n_blocks[span])
            start_mask, stop_mask = (
                _LOW_LANE_MASKS[np.clip(bound[rows] - 64 * blocks, 0, 64)]
                for bound in (starts, stops)
            )
            yield self._compare(rows, blocks, stop_mask & ~start_mask, radius)

    def _compare(
        self, rows: np.ndarray, blocks: np.ndarray, active_mask: np.ndarray, radius: int
    ) -> tuple[np.ndarray, ...]:
        """Compare each row with all 64 lanes of its block at once and return the active pairs within `radius`."""
        # Bias the counters so that they overflow exactly when a distance exceeds the radius.
        n_digits = max(1, radius.bit_length())
        bias = 2**n_digits - 1 - radius
        digits = [
            np.full(len(rows), _ALL_BITS_MASK if bias >> pos & 1 else 0, np.uint64)
            for pos in range(n_digits)
        ]
        for start_bit in range(0, 64, _PLANES_BETWEEN_CHECKS):
            queries = self.fingerprints[rows]
            for bit in range(start_bit, start_bit + _PLANES_BETWEEN_CHECKS, 2):
                diff_a, diff_b = (
                    self.planes[i][blocks] ^ ((queries >> i & 1) * _ALL_BITS_MASK)
                    for i in (bit, bit + 1)
                )
                # A carry-save adder consumes two planes and propagates a single carry to the higher digits.
                parity = diff_a ^ diff_b
                carry, digits[0] = (diff_a & diff_b) | (
                    parity & digits[0]
                ), parity ^ digits[0]
                for pos in range(1, n_digits):
                    carry, digits[pos] = carry & digits[pos], carry ^ digits[pos]
                active_mask &= ~carry
            candidates = np.flatnonzero(active_mask)
            rows, blocks, active_mask, *digits = (
                values[candidates] for values in (rows, blocks, active_mask, *digits)
            )
        matches, lanes = np.nonzero(_unpack_bits(active_mask))
        return rows[matches], 64 * blocks[matches] + lanes


def table_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within `max_distance` match under at least one.

    The masks grow in width and number with the corpus size.
    """
    target_bits, n_blocks = (
        math.log2(max(1, n_fingerprints / _BUCKET_ROWS)),
        max_distance + 1,
    )
    while (
        64 * (1 - max_distance / n_blocks) < target_bits
        and math.comb(n_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile pair and yield a spanning forest of its near-duplicates, with at most one edge per row."""
    for batch in rebatch_by_group(batches, ["bucket", "low", "high"]):
        rows = np.arange(len(batch))
        pair_ends, tile_ends = (
            np.repeat(bounds[1:], np.diff(bounds))
            for bounds in (
                group_bounds(batch, ["bucket", "low", "high", *extra_keys])
                for extra_keys in ([], ["tile"])
            )
        )
        starts = np.where(np.equal(batch["low"], batch["high"]), rows + 1, tile_ends)
        roots = rows.copy()
        planes = BitPlanes(batch["fingerprint"].to_numpy().view(np.uint64))
        for left, right in planes.close_pairs(starts, pair_ends, max_distance):
            union_sets(roots, left, right)
        nodes = batch["node"].to_numpy()
        has_parent = roots != rows
        yield pa.record_batch({"a": nodes[roots[has_parent]], "b": nodes[has_parent]})


def _find_near_duplicate_edges(
    nodes: DataFrame, n_nodes: int, max_distance: int, tile_rows: int
) -> DataFrame:
    masks = table_masks(n_nodes, max_distance)
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    candidates = filter_shared_buckets(
        nodes.withColumn("bucket", F.explode(F.array(*buckets))), n_nodes * len(masks)
    )
    n_tiles = tile_count(tile_rows)
    return (
        candidates.withColumn("tile", F.pmod(F.hash("fingerprint"), n_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .select("bucket", "low", "high", "tile", "fingerprint", "node")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high", "tile", "node")
        .mapInArrow(
            partial(_find_spanning_edges, max_distance=max_distance), "a long, b long"
        )
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_rows: int = 8192
) -> DataFrame:
    """Add `component_id`, the minimum ID in each connected component, to `(doc_id, fingerprint)`.

    Fingerprints within Hamming distance `max_distance` are connected. Identical fingerprints are deduplicated first.
    Buckets with more than `tile_rows` distinct fingerprints are split into tiles, and tile pairs are compared in
    separate tasks; the result is exact either way.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}")
    materialized = materialize(
        fingerprints.select(F.col("doc_id").cast("long"), "fingerprint")
    )
    with Scratch(materialized.sparkSession) as scratch:
        deduplicated = (
            materialized.dropna()
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("node"))
        )
        nodes, stats = scratch.store_measured(deduplicated, n_nodes=F.count("*"))
        labels = connected_components(
            _find_near_duplicate_edges(
                nodes, stats["n_nodes"], max_distance, tile_rows
            ),
            scratch,
        )
        component_id = F.coalesce("label", "node").alias("component_id")
        components = materialize(
            nodes.join(labels, "node", "left").select("fingerprint", component_id)
        )
    joined = find_hot_keys(materialized, "fingerprint", materialized.count()).join(
        materialized, components, "left"
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for every row of `docs`, using only `doc_id` and `text`.

    Null and empty texts have fingerprint 0 and are matched like any other. Texts are never truncated, and duplicate
    rows are preserved. A row with a null ID adds no edges and is assigned a component only if a row with a non-null
    ID has the same fingerprint. Empty input returns an empty result.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one full row per near-duplicate group, choosing the smallest ID. Rows with a null ID are dropped."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    deduplicated = docs.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return deduplicated.to(docs.schema.toNullable())
