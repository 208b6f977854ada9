"""Find the first occurrence of every repeated seed in a corpus with roughly one seed per word.

One row per seed would take many times the corpus size on disk. Instead, documents are grouped into blocks, each block
shuffles its distinct seeds as one packed row per bucket, and the resulting matches are merged into runs. A bucket
receives each seed at most once per block, however frequent the seed is.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import CHUNK_BYTES, lengths_to_bounds, packed, utf8_bytes
from regulars.llm.groups import StagingTables
from regulars.llm.words import argsort_hashes

# Parallel arrays of seed hash, `doc_id` and `place`, sorted by `doc_id` and `place`.
Seeds = tuple[np.ndarray, np.ndarray, np.ndarray]

_MAX_BLOCKS_PER_TASK = 16
_LINK_COLUMNS = ("doc_id", "place", "source_doc_id", "source_place")
_RUN_COLUMNS = (*_LINK_COLUMNS, "n_seeds")
_COLUMN_DTYPES = dict(
    seed="<i8",
    doc_id="<i8",
    place="<i4",
    source_doc_id="<i8",
    source_place="<i4",
    n_seeds="<i4",
)
_LINK_SCHEMA = "block int, is_local boolean, doc_id binary, place binary, source_doc_id binary, source_place binary"
_BUCKETED_SEED_SCHEMA = f"{_LINK_SCHEMA}, bucket int, seed binary"
_RUN_SCHEMA = (
    "doc_id long, place int, source_doc_id long, source_place int, n_seeds int"
)
_PACKED_RUN_SCHEMA = "block int, doc_id binary, place binary, source_doc_id binary, source_place binary, n_seeds binary"


def _find_first_occurrences(seeds: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the index of each seed's lowest-ranked occurrence, or -1 if unique. Equal seeds must differ in rank."""
    order = argsort_hashes(seeds)
    seeds = seeds[order]
    ranks = ranks[order]
    first_idx = np.empty_like(order)
    starts = np.flatnonzero(np.diff(seeds, prepend=~seeds[:1]))
    sizes = np.diff(starts, append=len(seeds))
    min_rank_idx = order[ranks == np.repeat(np.minimum.reduceat(ranks, starts), sizes)]
    first_idx[order] = np.repeat(np.where(sizes > 1, min_rank_idx, -1), sizes)
    return first_idx


def _pack_columns(bounds: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: packed(values.astype(_COLUMN_DTYPES[name], copy=False), bounds)
        for name, values in columns.items()
    }


def _unpack_columns(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [
        utf8_bytes(rows[name].cast(pa.binary()).combine_chunks())[0].view(
            _COLUMN_DTYPES[name]
        )
        for name in names
    ]


def _packed_lengths(rows: pa.Table) -> np.ndarray:
    return (
        pc.binary_length(rows["place"]).to_numpy()
        // np.dtype(_COLUMN_DTYPES["place"]).itemsize
    )


def _build_links(
    doc_ids: np.ndarray,
    offsets: np.ndarray,
    first_idx: np.ndarray,
    sizes: Sequence[int],
) -> dict[str, pa.Array]:
    """Link repeated seeds to their first occurrences, packing one row per consecutive group of the given `sizes`."""
    is_repeated = first_idx >= 0
    columns = (
        doc_ids[is_repeated],
        offsets[is_repeated],
        doc_ids[first_idx[is_repeated]],
        offsets[first_idx[is_repeated]],
    )
    return _pack_columns(
        lengths_to_bounds(is_repeated)[lengths_to_bounds(sizes)],
        **dict(zip(_LINK_COLUMNS, columns)),
    )


def _bucket_seeds(
    rows: pa.Table, seeds_of: Callable[[pa.Table], Seeds], n_buckets: int
) -> pa.Table:
    """Pack a block's distinct seeds by bucket, plus one row of links for seeds that repeat within the block."""
    block, (seeds, doc_ids, offsets) = rows["block"][0], seeds_of(rows)
    indices = np.arange(len(seeds))
    first_idx = _find_first_occurrences(seeds, indices)
    distinct_idx = np.flatnonzero((first_idx < 0) | (first_idx == indices))
    buckets = ((seeds[distinct_idx] >> 32) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = distinct_idx[np.argsort(buckets, kind="stable")]
    sizes = np.bincount(buckets)
    nonempty = np.flatnonzero(sizes).astype(np.int32)
    packed_seeds = _pack_columns(
        lengths_to_bounds(sizes[nonempty]),
        seed=seeds[order],
        doc_id=doc_ids[order],
        place=offsets[order],
    )
    local_links = _build_links(doc_ids, offsets, first_idx, [len(seeds)]) | {
        "bucket": np.int32([block.as_py() % n_buckets])
    }
    return pa.concat_tables(
        [
            pa.table({"block": pa.repeat(block, 1), "is_local": [True]} | local_links),
            pa.table(
                {"block": pa.repeat(block, len(nonempty)), "bucket": nonempty}
                | packed_seeds
            ),
        ],
        promote_options="default",
    )


def _link_across_blocks(rows: pa.Table) -> pa.Table:
    """Build per-block links for the seeds in this bucket that occur in multiple blocks. Local links pass through."""
    seed_rows = rows.filter(rows["seed"].is_valid())
    seeds, doc_ids, offsets = _unpack_columns(seed_rows, "seed", "doc_id", "place")
    links = _build_links(
        doc_ids,
        offsets,
        _find_first_occurrences(seeds, doc_ids),
        _packed_lengths(seed_rows),
    )
    link_rows = pa.table(
        {"block": seed_rows["block"], "is_local": np.zeros(len(seed_rows), bool)}
        | links
    )
    return pa.concat_tables(
        [link_rows, rows.filter(rows["is_local"]).select(link_rows.column_names)]
    )


def _merge_links_into_runs(rows: pa.Table) -> pa.Table:
    """Resolve a block's local links to global first occurrences, then merge links that are adjacent on both sides."""
    links = _unpack_columns(rows, *_LINK_COLUMNS)
    is_local = np.repeat(rows["is_local"].to_numpy(), _packed_lengths(rows))
    block_doc_ids = np.sort(pc.unique(links[0]).to_numpy())

    def encode_position(doc_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(block_doc_ids, doc_ids) << 32 | offsets

    # A seed's first occurrence in the block may have both a local and a cross-block link. Keep the cross-block one.
    positions = encode_position(*links[:2])
    order = np.argsort(2 * positions + is_local)
    order = order[np.diff(positions[order], prepend=-1) != 0]
    doc_ids, offsets, source_ids, source_offsets, positions, is_local = (
        x[order] for x in (*links, positions, is_local)
    )
    first_idx = np.searchsorted(
        positions, encode_position(source_ids[is_local], source_offsets[is_local])
    )
    source_ids[is_local], source_offsets[is_local] = (
        source_ids[first_idx],
        source_offsets[first_idx],
    )
    continues_run = (
        (np.diff(positions) == 1)
        & (np.diff(source_ids) == 0)
        & (np.diff(source_offsets) == 1)
    )
    starts = np.flatnonzero(np.append(True, ~continues_run))
    columns = (
        doc_ids[starts],
        offsets[starts],
        source_ids[starts],
        source_offsets[starts],
    )
    return pa.table(
        dict(
            zip(_LINK_COLUMNS, columns),
            n_seeds=np.diff(starts, append=len(offsets)).astype(np.int32),
        )
    )


def _pack_runs(rows: pa.Table) -> pa.Table:
    """Merge a block's links into runs and pack them into one row."""
    runs = _merge_links_into_runs(rows)
    columns = {name: runs[name].to_numpy() for name in _RUN_COLUMNS}
    return pa.table(
        {"block": rows["block"][:1]}
        | _pack_columns(lengths_to_bounds([len(runs)]), **columns)
    )


def unpack_runs(packed_runs: pa.Table) -> pa.Table:
    """Unpack an Arrow table of `find_packed_runs` rows into one row per run."""
    return pa.table(
        dict(zip(_RUN_COLUMNS, _unpack_columns(packed_runs, *_RUN_COLUMNS)))
    )


def explode_runs(packed_runs: DataFrame) -> DataFrame:
    """Explode the result of `find_packed_runs` into one row per run."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from unpack_runs(pa.table(batch)).to_batches()

    return packed_runs.mapInArrow(unpack_batches, _RUN_SCHEMA)


def _match(
    rows: DataFrame,
    slices: Sequence[Callable[[pa.Table], Seeds]],
    n_bytes: int,
    stages: StagingTables,
    finalize: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Link repeated seeds to their first occurrences, apply `finalize` to each block's links, and stage the result."""
    spark = rows.sparkSession
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_bytes / CHUNK_BYTES), n_cores)
    n_buckets = max(math.ceil(n_blocks / len(slices)), n_cores)
    # Starting a Python task costs about as much as processing a block, so use as few task waves as memory allows.
    n_tasks = n_cores * math.ceil(n_blocks / (n_cores * _MAX_BLOCKS_PER_TASK))
    if "block" not in rows.columns:
        rows = rows.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")
        )

    def apply_per_group(
        df: DataFrame,
        key: str,
        func: Callable[[pa.Table], pa.Table],
        output_schema: str,
    ) -> DataFrame:
        """Apply `func` to groups numbered from 0, partitioned round-robin because hashing so few keys causes skew."""
        return (
            df.repartitionById(n_tasks, key)
            .groupBy(key)
            .applyInArrow(lambda group: func(group), output_schema)
        )

    def find_links(seeds_of: Callable[[pa.Table], Seeds]) -> DataFrame:
        bucketed_seeds = apply_per_group(
            rows,
            "block",
            partial(_bucket_seeds, seeds_of=seeds_of, n_buckets=n_buckets),
            _BUCKETED_SEED_SCHEMA,
        )
        return apply_per_group(
            bucketed_seeds, "bucket", _link_across_blocks, _LINK_SCHEMA
        ).filter(F.length("place") > 0)

    with StagingTables(spark) as link_stages:
        slice_links = map(find_links, slices)
        links = reduce(
            DataFrame.unionByName,
            map(link_stages.store, slice_links) if slices[1:] else slice_links,
        )
        return stages.store(apply_per_group(links, "block", finalize, schema))


def repeated_runs(
    rows: DataFrame,
    slices: Sequence[Callable[[pa.Table], Seeds]],
    n_bytes: int,
    stages: StagingTables,
) -> DataFrame:
    """Return `(doc_id, place, source_doc_id, source_place, n_seeds)` for each run of repeated seeds.

    The source is the run's first occurrence, and a first occurrence points to itself. Each function in `slices`
    extracts seeds from the `rows` of a group of whole documents. Slices must not share seeds, and are shuffled one at
    a time. `n_bytes` is the total text size of the corpus. Rows are assigned to blocks by `doc_id`, unless they already
    have a `block` column, as the output of `find_packed_runs` does.
    """
    return _match(rows, slices, n_bytes, stages, _merge_links_into_runs, _RUN_SCHEMA)


def find_packed_runs(
    rows: DataFrame,
    slices: Sequence[Callable[[pa.Table], Seeds]],
    n_bytes: int,
    stages: StagingTables,
) -> DataFrame:
    """Return `repeated_runs` packed as one row per block, far cheaper to shuffle and sort when deriving more seeds."""
    return _match(rows, slices, n_bytes, stages, _pack_runs, _PACKED_RUN_SCHEMA)
