"""Approximate nearest neighbour search by collision counting in query-centred windows.

Implements query-aware locality-sensitive hashing (Huang et al., 2015). Each hash table is the sorted array of one
random projection. A vector collides with a query when its projection falls in the window around the query's
projection. Widening the windows replaces rehashing at a larger radius (virtual rehashing).
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.session import get_shuffle_partitions

# Window half-width in search radii. Near this value, collisions best separate vectors inside and outside the radius.
_RADIUS_FACTOR = 1.2
_QUERY_BATCH_SIZE = 256
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CollisionHashing:
    """LSH parameters. `miss_rate` is the false negative probability for a vector at exactly the search radius."""

    n_projections: int = 128
    miss_rate: float = 0.05
    min_growth: float = 1.1
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The minimum collision count at which a vector's exact distance is computed."""
        normal, n = NormalDist(), self.n_projections
        prob = 2 * normal.cdf(_RADIUS_FACTOR) - 1
        return max(
            1,
            math.floor(
                n * prob
                + normal.inv_cdf(self.miss_rate) * math.sqrt(n * prob * (1 - prob))
            ),
        )

    def directions(self, n_dimensions: int) -> np.ndarray:
        """Generate random directions in orthogonal sets, for lower collision count variance than independent ones."""
        rng = np.random.default_rng(self.seed)
        set_size = min(n_dimensions, self.n_projections)
        n_sets = math.ceil(self.n_projections / set_size)
        sets = [
            np.linalg.qr(rng.normal(size=(n_dimensions, set_size)))[0].T
            for _ in range(n_sets)
        ]
        return np.vstack(sets)[: self.n_projections] * math.sqrt(n_dimensions)


class ShardIndex:
    """LSH index holding the sorted projections of one shard's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashing: CollisionHashing):
        self.ids = ids
        self.vectors = vectors
        self.hashing = hashing
        self.directions = hashing.directions(vectors.shape[1])
        projections = self.directions @ vectors.T
        order = np.argsort(projections, axis=1)
        self.values = np.take_along_axis(projections, order, axis=1)
        self.rows = order.ravel()
        gaps = np.diff(np.unique(self.values[0]))
        self.usual_gap = float(np.median(gaps)) if len(gaps) else 1.0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list["Search"]:
        """Search a batch of queries, widening their windows until each has `k` verified vectors within its radius."""
        searches = [
            Search(self, query_id, query, k)
            for query_id, query in zip(query_ids, queries)
        ]
        centres = self.directions @ queries.T
        while active := [i for i, search in enumerate(searches) if not search.done]:
            half_widths = _RADIUS_FACTOR * np.array(
                [searches[i].radius for i in active]
            )
            starts = self._locate(centres[:, active] - half_widths, "left")
            stops = self._locate(centres[:, active] + half_widths, "right")
            for i, start, stop in zip(active, starts, stops):
                searches[i].widen(start, stop)
        return searches

    def _locate(self, bounds: np.ndarray, side: str) -> list[list[int]]:
        """Return the offset into `rows` of each query's window bound in each projection."""
        offsets = np.array(
            [
                np.searchsorted(values, bound, side)
                for values, bound in zip(self.values, bounds)
            ]
        )
        return (offsets.T + len(self.ids) * np.arange(len(self.values))).tolist()


class Search:
    """Search state for one query in one shard: its windows, collision counts and top-k verified vectors."""

    def __init__(self, index: ShardIndex, query_id: int, query: np.ndarray, k: int):
        self.query_id, self.done = query_id, False
        # Start with a window far wider than any rounding error, so identical vectors get the same collisions.
        self.radius = max(k * index.usual_gap, 1e-9 * np.abs(query).max())
        self.ids = np.zeros(0, np.int64)
        self.distances = np.zeros(0)
        self.unverified = index.ids != query_id
        self._index = index
        self._query = query
        self._k = k
        self._threshold = index.hashing.threshold
        self._collisions = np.zeros(len(index.ids), np.int32)
        self._starts = self._stops = None

    def widen(self, starts: list[int], stops: list[int]) -> None:
        """Count new collisions in the wider windows, verify vectors that reach the threshold, and update the radius."""
        new_ranges = zip(
            starts + (self._stops or starts), (self._starts or starts) + stops
        )
        new_rows = np.concatenate(
            [self._index.rows[start:stop] for start, stop in new_ranges]
        )
        self._collisions += np.bincount(new_rows, minlength=len(self._collisions))
        self._starts, self._stops = starts, stops
        self._verify(
            np.flatnonzero(self.unverified & (self._collisions >= self._threshold))
        )

        kth_distance = (
            self.distances[-1] if len(self.distances) == self._k else math.inf
        )
        self.done = kth_distance <= self.radius or not self.unverified.any()
        if not self.done:
            # Collision counts grow no faster than the windows, so skip radii at which no vector could be verified.
            required_growth = self._threshold / max(
                1, self._collisions[self.unverified].max()
            )
            self.radius = min(
                self.radius * max(self._index.hashing.min_growth, required_growth),
                kth_distance,
            )

    def _verify(self, rows: np.ndarray) -> None:
        self.unverified[rows] = False
        new_distances = np.sqrt(
            np.square(self._index.vectors[rows] - self._query).sum(axis=1)
        )
        ids = np.concatenate([self.ids, self._index.ids[rows]])
        distances = np.concatenate([self.distances, new_distances])
        top_k = np.lexsort((ids, distances))[: self._k]
        self.ids, self.distances = ids[top_k], distances[top_k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector, F.size(vector).alias("n_dimensions")
    )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct ids and their float64 vectors, keeping the lexicographically smallest vector for each id."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(ids), -1)
    )
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    order = np.lexsort(vectors.T[::-1])
    distinct_ids, first_idx = np.unique(ids[order], return_index=True)
    return distinct_ids, vectors[order[first_idx]]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    hashing: CollisionHashing = CollisionHashing(),
    shard_rows: int = 16_384,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's approximate top `k`, by exact Euclidean distance.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Vectors are indexed in shards of about
    `shard_rows` rows, and a task searches one shard for one block of about `block_queries` queries.

    A query never matches its own id, and ties go to the smaller id. Rows are dropped if their id is null, or if their
    vector is null, all zeros, or contains a null or non-finite value. Only vectors of equal dimension are compared.
    Duplicate ids count once. If either input is empty, the result is empty.
    """
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / block_queries))
    group_keys = ["n_dimensions", "shard", "block"]
    # Groups are compute-heavy relative to their byte size, so partitions must not be coalesced by size.
    n_tasks = max(get_shuffle_partitions(vectors.sparkSession), n_shards)

    def replicate_and_group(
        df: DataFrame, salt_col: str, n_salts: int, replica_col: str, n_replicas: int
    ):
        salted = _filter_valid_vectors(df).withColumn(
            salt_col, F.pmod(F.hash("vec_id"), F.lit(n_salts))
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated.repartition(n_tasks, *group_keys).groupBy(*group_keys)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _NEIGHBOUR_SCHEMA.empty_table()
        index, (ids, query_vectors), results = (
            ShardIndex(*_to_matrix(shard), hashing),
            _to_matrix(block),
            [],
        )
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            for search in index.search(ids[batch], query_vectors[batch], k):
                results.append(
                    (
                        np.full(len(search.ids), search.query_id),
                        search.ids,
                        search.distances,
                    )
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], _NEIGHBOUR_SCHEMA
        )

    shards = replicate_and_group(vectors, "shard", n_shards, "block", n_blocks)
    blocks = replicate_and_group(queries, "block", n_blocks, "shard", n_shards)
    candidates = shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
