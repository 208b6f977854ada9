"""Pack documents into training sequences with best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling", 2024).
The pieces are hash-partitioned into shards of bounded size. Each shard then has the corpus's length distribution, so
packing shards independently is about as efficient as packing globally.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regulars.llm.batches import group_bounds
from regulars.llm.tokens import ID_TYPE, tokenize_into_pieces
from regulars.session import get_shuffle_partitions
from regulars.sources.storage import materialize

_SEQUENCE_BITS = 32
_SHARD_BYTES = 64 << 20


class OpenSequenceTree:
    """Segment tree of partially filled sequences, indexed by remaining capacity.

    A leaf stores its capacity if some sequence has exactly that much left. Internal nodes store their subtree maximum.
    """

    def __init__(self, window: int, first_id: int = 0):
        self._window, self._next_id = window, first_id
        self._n_leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._n_leaves)
        self._by_room: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit sequence, or a new one if none fits, and return `(sequence_id, offset)`."""
        if self._tree[1] < length:
            sequence_id = self._next_id
            capacity = self._window
            self._next_id += 1
        else:
            capacity = self._tightest(length)
            sequence_id = self._by_room[capacity].pop()
            if not self._by_room[capacity]:
                self._set_leaf(capacity, 0)
        if remaining := capacity - length:
            self._by_room.setdefault(remaining, []).append(sequence_id)
            self._set_leaf(remaining, remaining)
        return sequence_id, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._n_leaves

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._n_leaves + capacity
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node = node // 2


def _place_sorted_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Place a stream of pieces sorted by shard and descending length, keeping only the open sequences in memory."""
    shard, open_sequences = None, None
    for batch in filter(len, batches):
        bounds = group_bounds(batch, ["shard"])
        placements = []
        for start, stop in zip(bounds, bounds[1:]):
            if (current_shard := batch["shard"][start].as_py()) != shard:
                shard = current_shard
                open_sequences = OpenSequenceTree(
                    window, current_shard << _SEQUENCE_BITS
                )
            placements += map(
                open_sequences.place,
                batch["piece"].field("length").to_numpy()[start:stop].tolist(),
            )
        yield pa.record_batch(
            [batch["piece"], *np.array(placements).T],
            ["piece", "sequence_id", "offset"],
        )


def place_pieces(
    pieces: DataFrame, window: int = 2048, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, overwriting any columns with those names.

    Each piece must have a `length` from 1 to `window`. Other columns are preserved and used to break ties, so the
    result doesn't depend on row order. Duplicate rows are placed separately. Sequence ids are unique but not
    consecutive.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    n_pieces, n_valid = materialized.agg(
        F.count("*"), F.count_if(F.col("length").between(1, window))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {window}"
        )
    piece_structs = materialized.select(F.struct("*").alias("piece"))
    piece_hash = F.xxhash64("piece")
    n_shards = max(1, math.ceil(n_pieces / shard_pieces))
    output_schema = StructType(
        [*piece_structs.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return (
        piece_structs.withColumn(
            "shard", F.pmod(piece_hash, F.lit(n_shards)).cast("int")
        )
        .repartitionById(
            min(n_shards, get_shuffle_partitions(pieces.sparkSession)), "shard"
        )
        .sortWithinPartitions("shard", F.desc("piece.length"), piece_hash)
        .mapInArrow(partial(_place_sorted_pieces, window=window), output_schema)
        .select("piece.*", "sequence_id", "offset")
    )


def build_packing_manifest(
    pieces: DataFrame, window: int = 2048, with_ids: bool = False
) -> DataFrame:
    """Return each piece's placement and the CRC-32 of its token ids. The ids are only shuffled if `with_ids` is set."""
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    if with_ids:
        return place_pieces(
            pieces, window, _SHARD_BYTES // (ID_TYPE.itemsize * window)
        ).select(*columns, "ids")
    return place_pieces(pieces.drop("ids"), window).select(*columns)


def assemble_sequences(
    manifest: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, its `ids` as bytes, and the `doc_ids` and `offsets` of its pieces.

    The ids are padded to `window`, unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = manifest.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    n_padding = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(window - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.substring(
        F.lit(np.full(window, pad_id, ID_TYPE).tobytes()),
        1,
        ID_TYPE.itemsize * n_padding,
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(ids, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 2048,
    eos_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents into padded training sequences. See `tokenize_into_pieces` for edge cases."""
    manifest = build_packing_manifest(
        tokenize_into_pieces(docs, tokenizer_file, window, eos_id),
        window,
        with_ids=True,
    )
    return assemble_sequences(manifest, window, pad_id)
