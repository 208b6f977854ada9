"""Chain seeds shared by two texts into aligned passages. Positions are 0-based word indices; ends are exclusive."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# X-drop threshold: an extension stops once its score falls more than this many edits below its best score.
_PATIENCE = 3
# Edits may cluster near the end of a passage, so ends are extended at this lower identity, still well above chance.
_END_IDENTITY = 0.5
# Wavefront cost is quadratic in the number of edits, so an extension restarts from its best point after this many.
_LEG_EDITS = 64

# (text words consumed, source words consumed, edit count) of an alignment.
_AlignmentPoint = tuple[int, int, int]


class Anchor(NamedTuple):
    """A matching span with a fixed offset between the text and the source."""

    start: int
    end: int
    source_start: int
    source_end: int


class MaxFenwickTree:
    """Fenwick tree over `(value, item)` with O(log n) prefix-maximum queries and increase-only updates."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def offer(self, place: int, entry: tuple[float, int]) -> None:
        nodes, node = self._nodes, place + 1
        # A parent covers its child's range, so its value is at least as large and the update can stop early.
        while node < len(nodes) and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def best_before(self, stop: int) -> tuple[float, int]:
        best = self._nodes[0]
        while stop:
            best = max(best, self._nodes[stop])
            stop -= stop & -stop
        return best


def merge_matches(
    pair_ids: np.ndarray, matches: np.ndarray, max_step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge nearby matches `(position, source position, length)` on the same diagonal into anchors.

    `pair_ids` identifies the text pair of each match. Returns the pair id and fields of each anchor, in sorted order.
    """
    positions, source_positions, lengths = matches.T
    order = np.lexsort((positions, source_positions - positions, pair_ids))
    pair_ids, offsets, starts, ends = (
        x[order]
        for x in (
            pair_ids,
            source_positions - positions,
            positions,
            positions + lengths,
        )
    )
    is_first = (np.diff(pair_ids, prepend=-1) != 0) | (offsets != np.roll(offsets, 1))
    diagonals = np.cumsum(is_first) << 32
    max_ends = np.maximum.accumulate(diagonals + ends) - diagonals
    is_first |= starts - np.roll(max_ends, 1) >= max_step
    pair_ids, offsets, starts, ends = (
        pair_ids[is_first],
        offsets[is_first],
        starts[is_first],
        max_ends[np.roll(is_first, -1)],
    )
    order = np.lexsort((ends, starts, pair_ids))
    return (
        pair_ids[order],
        np.column_stack([starts, ends, starts + offsets, ends + offsets])[order],
    )


def merge_seeds(matches: Iterable[tuple[int, int, int]], max_step: int) -> list[Anchor]:
    """Apply `merge_matches` to a single pair of texts."""
    matches = np.array(list(matches), np.int64).reshape(-1, 3)
    _, anchors = merge_matches(np.zeros(len(matches), np.int64), matches, max_step)
    return list(map(Anchor._make, anchors.tolist()))


def chain_scores(
    anchors: Sequence[Anchor], bonus: float, gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best collinear chain ending at each sorted anchor, and its predecessor (-1 if none).

    An anchor scores its length plus `bonus`, and each word skipped in either text costs `gap_cost`. The gap cost
    splits into one term per anchor, so the best predecessor is a prefix maximum over the source ends seen so far.
    """
    source_ends = sorted({source_end for _, _, _, source_end in anchors})
    ends = [end for _, end, _, _ in anchors]
    pending = sorted(range(len(anchors)), key=ends.__getitem__, reverse=True)
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for start, end, source_start, _ in anchors:
        while ends[pending[-1]] <= start:
            index = pending.pop()
            _, prev_end, _, source_end = anchors[index]
            adjusted_score = scores[index] + gap_cost * (prev_end + source_end)
            tree.offer(bisect_left(source_ends, source_end), (adjusted_score, index))
        best, predecessor = tree.best_before(bisect_right(source_ends, source_start))
        gain = best - gap_cost * (start + source_start)
        scores.append(end - start + bonus + (gain if gain > 0 else 0))
        predecessors.append(predecessor if gain > 0 else -1)
    return scores, predecessors


def find_best_chains(
    anchors: Sequence[Anchor], bonus: float, gap_cost: float, max_gap: int
) -> Iterator[list[int]]:
    """Yield disjoint chains of anchor indices, best score first, split at gaps longer than `max_gap` words."""
    scores, predecessors = chain_scores(anchors, bonus, gap_cost)
    visited = {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            if chain:
                (_, end, _, source_end), (start, _, source_start, _) = (
                    anchors[index],
                    anchors[chain[-1]],
                )
                if max(start - end, source_start - source_end) > max_gap:
                    break
            chain.append(index)
            visited.add(index)
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def chain_pairs(
    pair_ids: np.ndarray,
    anchors: np.ndarray,
    bonus: float,
    gap_cost: float,
    max_gap: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run `find_best_chains` on each text pair's sorted anchors. Return row indices in chain order and chain sizes.

    Most pairs have one anchor, or only anchors that overlap in the source. These skip scoring, as each is a chain.
    """
    rows = np.arange(len(pair_ids))
    sizes = np.ones(len(pair_ids), np.int64)
    bounds = np.flatnonzero(np.diff(pair_ids, prepend=-1, append=-1))
    _, _, source_starts, source_ends = anchors.T
    may_chain = np.minimum.reduceat(source_ends, bounds[:-1]) <= np.maximum.reduceat(
        source_starts, bounds[:-1]
    )
    for first, stop in zip(
        bounds[:-1][may_chain].tolist(), bounds[1:][may_chain].tolist()
    ):
        chains = list(
            find_best_chains(anchors[first:stop].tolist(), bonus, gap_cost, max_gap)
        )
        rows[first:stop] = [first + index for chain in chains for index in chain]
        sizes[first:stop] = [*map(len, chains)] + [0] * (stop - first - len(chains))
    return rows, sizes[sizes > 0]


def prefix_lcs_lengths(texts: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Return, in row i, the longest common subsequence length of each text's first i words and its source.

    Both inputs have the same shape, with one column per pair. The dynamic programming table is filled by
    antidiagonals, whose cells don't depend on each other.
    """
    width, n_pairs = texts.shape
    current, previous = np.zeros((2, width + 1, n_pairs), np.min_scalar_type(width))
    for antidiagonal in range(2, 2 * width + 1):
        low = max(1, antidiagonal - width)
        high = min(width + 1, antidiagonal)
        rows = slice(low, high)
        rows_above = slice(low - 1, high - 1)
        is_equal = (
            texts[rows_above] == sources[antidiagonal - high : antidiagonal - low][::-1]
        )
        updated = np.maximum(
            np.maximum(current[rows_above], current[rows]),
            previous[rows_above] + is_equal.view(np.uint8),
        )
        previous[rows] = current[rows]
        current[rows] = updated
    return current


def _wavefronts(text: Sequence[int], source: Sequence[int]) -> Iterator[dict[int, int]]:
    """Yield the furthest `text` position reachable on each diagonal with 0, 1, 2, ... edits (Ukkonen, 1985)."""
    n_text = len(text)
    n_source = len(source)
    low = 0
    high = 0
    previous = [-1, -1, -1]
    while True:
        wavefront = {}
        # This loop dominates alignment time, and conditional expressions are much faster than `min` and `max`.
        for offset, lower, same, higher in zip(
            range(low, high + 1), previous, previous[1:], previous[2:]
        ):
            pos = (same if same > higher else higher) + 1
            pos = pos if pos > lower else lower
            limit = n_text if n_text < n_source - offset else n_source - offset
            while pos < limit and text[pos] == source[pos + offset]:
                pos += 1
            wavefront[offset] = pos if pos < limit else limit
        yield wavefront
        can_widen = low > -n_text
        previous = [-1] * (1 + can_widen) + [*wavefront.values(), -1, -1]
        low = low - can_widen
        high = high + (high < n_source)


def edit_distance(text: Sequence[int], source: Sequence[int]) -> int:
    wavefronts = enumerate(_wavefronts(text, source))
    return next(
        edits
        for edits, wavefront in wavefronts
        if wavefront.get(len(source) - len(text)) == len(text)
    )


def _max_lookahead(min_identity: float) -> int:
    """Bound the words scanned before the X-drop cutoff: each edit without a match costs at least `min_identity`."""
    return int(_PATIENCE / max(min_identity, 1e-9)) + 3


def _extend_step(
    text: Sequence[int], source: Sequence[int], min_identity: float
) -> list[_AlignmentPoint]:
    """Run one round of prefix alignment and return each point that sets a new best score against `min_identity`."""
    best_score = -1.0
    points = []
    lookahead = _max_lookahead(min_identity)
    for edits, wavefront in enumerate(_wavefronts(text, source)):
        if not edits and set(text[wavefront[0] : wavefront[0] + lookahead]).isdisjoint(
            source[wavefront[0] : wavefront[0] + lookahead]
        ):
            return [(wavefront[0], wavefront[0], 0)]
        span, offset = max(
            [
                (pos + offset if offset < 0 else pos, offset)
                for offset, pos in wavefront.items()
            ]
        )
        score = max(1 - min_identity, 1e-9) * span - edits
        if score > best_score:
            best_score = score
            points.append((wavefront[offset], wavefront[offset] + offset, edits))
        if score < best_score - _PATIENCE or points[-1][2] >= _LEG_EDITS:
            return points


def _extend_alignment(
    text: np.ndarray,
    source: np.ndarray,
    min_identity: float,
    cache: dict[tuple[int, int], _AlignmentPoint],
) -> _AlignmentPoint:
    """Return the end point of the prefix alignment, of any length, that scores best against `min_identity`.

    `cache` holds the remainder of earlier long extensions from each point, keyed by the words left in both texts.
    """
    path, (pos, source_pos, edits), should_continue = [], (0, 0, 0), True
    while should_continue:
        cached = (
            cache.get((len(text) - pos, len(source) - source_pos)) if path else None
        )
        points = (
            [cached]
            if cached
            else _extend_step(text[pos:].data, source[source_pos:].data, min_identity)
        )
        path += [
            (pos + words, source_pos + source_words, edits + step_edits)
            for words, source_words, step_edits in points
        ]
        (pos, source_pos, edits), should_continue = (
            path[-1],
            not cached and points[-1][2] >= _LEG_EDITS,
        )
    if edits >= _LEG_EDITS:
        for point_pos, point_source_pos, point_edits in path:
            cache[len(text) - point_pos, len(source) - point_source_pos] = (
                pos - point_pos,
                source_pos - point_source_pos,
                edits - point_edits,
            )
    return pos, source_pos, edits


def find_exact_extensions(
    texts: np.ndarray, sources: np.ndarray, min_identity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's common prefix length, and whether `align_chain` would extend by exactly that prefix.

    Every row must end in one or more padding values that match nothing on the other side.
    """
    width = texts.shape[1]
    n_equal = np.argmax(texts != sources, axis=1)
    lookahead = min(_max_lookahead(min(min_identity, _END_IDENTITY)), width)
    lookahead_indices = np.minimum(
        n_equal + np.arange(lookahead)[:, None], width - 1
    ) + width * np.arange(len(texts))
    text_words = texts.ravel()[lookahead_indices]
    return n_equal, ~np.any(
        [
            (text_words == words).any(axis=0)
            for words in sources.ravel()[lookahead_indices]
        ],
        axis=0,
    )


def align_chain(
    chain: Sequence[Anchor], text: np.ndarray, source: np.ndarray, min_identity: float
) -> Iterator[tuple[Anchor, float]]:
    """Yield a chain's aligned passages with their identity: 1 - edits / word count of the longer side.

    The gaps between anchors are aligned and both ends are extended. A chain below `min_identity` is retried with
    stricter end extension, then split at the gap with the most edits, so poor matches never mask a close one.
    """
    anchor_edits = [
        np.count_nonzero(
            text[anchor.start : anchor.end]
            != source[anchor.source_start : anchor.source_end]
        )
        for anchor in chain
    ]
    gap_edits = [
        edit_distance(
            text[left.end : right.start].tolist(),
            source[left.source_end : right.source_start].tolist(),
        )
        for left, right in pairwise(chain)
    ]
    left_cache = defaultdict(dict)
    right_cache = defaultdict(dict)

    def extend_subchain(
        first: int, last: int, end_identity: float
    ) -> tuple[Anchor, float] | None:
        (start, _, source_start, _), (_, end, _, source_end) = chain[first], chain[last]
        reversed_prefixes = text[:start][::-1], source[:source_start][::-1]
        n_left, n_source_left, left_edits = _extend_alignment(
            *reversed_prefixes, end_identity, left_cache[end_identity]
        )
        n_right, n_source_right, right_edits = _extend_alignment(
            text[end:], source[source_end:], end_identity, right_cache[end_identity]
        )
        span = Anchor(
            start - n_left,
            end + n_right,
            source_start - n_source_left,
            source_end + n_source_right,
        )
        edits = (
            left_edits
            + sum(anchor_edits[first : last + 1])
            + sum(gap_edits[first:last])
            + right_edits
        )
        identity = 1 - edits / max(
            span.end - span.start, span.source_end - span.source_start
        )
        return (span, identity) if identity >= min_identity else None

    subchains = [(0, len(chain) - 1)]
    while subchains:
        first, last = subchains.pop()
        if passage := extend_subchain(
            first, last, min(min_identity, _END_IDENTITY)
        ) or extend_subchain(first, last, min_identity):
            yield passage
        elif first < last:
            worst_gap = max(range(first, last), key=gap_edits.__getitem__)
            subchains += [(first, worst_gap), (worst_gap + 1, last)]
