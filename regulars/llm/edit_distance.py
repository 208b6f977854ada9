"""Edit distance as a column expression, using the banded bit-vector algorithm (Myers, 1999; Hyyrö, 2003).

Only diagonals within `max_edits` of the main diagonal matter. Two bit vectors, with one bit per diagonal, mark the
positive and negative vertical deltas of the distance matrix, so a few bitwise operations compute a whole column.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from regulars.llm.expressions import let

MAX_EDITS = 30


def _bitwise_or(*bits: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays, which must differ."""
    return (
        F.array_position(F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False)
        - 1
    ).cast("int")


def _make_state(vertical_pos: Column, vertical_neg: Column, distance: Column) -> Column:
    return F.struct(
        vertical_pos.cast("long").alias("rises"),
        vertical_neg.cast("long").alias("falls"),
        distance.alias("distance"),
    )


def _banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the edit distance of two unequal arrays, exact up to `max_edits`. Lengths may differ by at most that."""
    band_mask = 2 ** (2 * max_edits + 1) - 1
    length_diff = F.size(left) - F.size(right)

    def advance(state: Column, col_index: Column) -> Column:
        def update_state(diagonal_zero: Column) -> Column:
            horizontal_pos = _bitwise_or(
                vertical_neg, F.bitwise_not(_bitwise_or(diagonal_zero, vertical_pos))
            )
            shifted = F.shiftright(diagonal_zero, 1)
            next_vertical_pos = _bitwise_or(
                diagonal_zero.bitwiseAND(vertical_pos),
                F.bitwise_not(_bitwise_or(shifted, horizontal_pos)),
            ).bitwiseAND(band_mask)
            return _make_state(
                next_vertical_pos,
                shifted.bitwiseAND(horizontal_pos),
                state["distance"]
                + 1
                - F.bit_get(diagonal_zero, max_edits + length_diff),
            )

        def compute_diagonal_zero(match_mask: Column) -> Column:
            return _bitwise_or(
                (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                    vertical_pos
                ),
                match_mask,
                vertical_neg,
            ).bitwiseAND(band_mask)

        vertical_pos = state["rises"]
        vertical_neg = state["falls"]
        matches = [
            F.when(
                F.get(left, col_index + (bit - max_edits)) == right[col_index], 1 << bit
            )
            .otherwise(0)
            .cast("long")
            for bit in range(2 * max_edits + 1)
        ]
        next_state = let(
            let(_bitwise_or(*matches), compute_diagonal_zero), update_state
        )
        # The distance never decreases along a diagonal, so stop updating once it exceeds the bound.
        return F.when(state["distance"] > max_edits, state).otherwise(next_state)

    def scan_differing_range(prefix_length: Column) -> Column:
        max_suffix_length = F.least(F.size(left), F.size(right)) - prefix_length
        stop = F.size(right) - F.least(
            _common_prefix_length(F.reverse(left), F.reverse(right)), max_suffix_length
        )
        col_indices = F.transform(
            F.array_repeat(F.lit(0), stop - prefix_length),
            lambda _, i: prefix_length + i,
        )
        upper_band_mask = 2**max_edits - 1
        return F.aggregate(
            col_indices,
            _make_state(
                F.lit(band_mask - upper_band_mask),
                F.lit(upper_band_mask),
                F.abs(length_diff),
            ),
            advance,
        )

    return let(_common_prefix_length(left, right), scan_differing_range)["distance"]


def _split_characters(text: Column) -> Column:
    return F.slice(F.split(text, ""), 1, F.length(text))


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at `max_edits + 1`; null if either string is null."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}, not {max_edits}")
    distance = let(
        _split_characters(left),
        lambda left_chars: let(
            _split_characters(right),
            lambda right_chars: _banded_edit_distance(
                left_chars, right_chars, max_edits
            ),
        ),
    )
    exceeds_length_bound = F.abs(F.length(left) - F.length(right)) > max_edits
    return (
        F.when(left == right, 0)
        .when(exceeds_length_bound, max_edits + 1)
        .when(left != right, distance)
    )


def bigram_parities(text: Column) -> Column:
    """Return a 64-bit signature in which each character bigram flips one bit, so an edit changes at most four."""

    def compute_signature(characters: Column) -> Column:
        def hash_bigram_to_bit(character: Column, i: Column) -> Column:
            return F.call_function(
                "shiftleft",
                F.lit(1).cast("long"),
                F.hash(character, F.get(characters, i + 1)),
            )

        return F.aggregate(
            F.transform(characters, hash_bigram_to_bit),
            F.lit(0).cast("long"),
            lambda acc, bit: acc.bitwiseXOR(bit),
        )

    return let(F.split(text, ""), compute_signature)


def may_be_within(
    left_parities: Column, right_parities: Column, max_edits: int
) -> Column:
    """Prefilter a pair: return false only if its `bigram_parities` prove the distance exceeds `max_edits`."""
    return (
        F.nvl(F.bit_count(left_parities.bitwiseXOR(right_parities)), F.lit(0))
        <= 4 * max_edits
    )
