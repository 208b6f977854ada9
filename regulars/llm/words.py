"""Split, hash and dictionary-encode the words in a batch of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from regulars.llm.batches import lengths_to_bounds, concat_ranges, run_sums, utf8_bytes

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 40


def mix(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each 64-bit hash with the corresponding value."""
    mixed = (hashes ^ values.astype(np.uint64, copy=False)) * _GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(29))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of the hashes.

    Presorting with the row index packed into the low bits is faster, and leaves the final sort nearly ordered input.
    """
    n_bits = len(hashes).bit_length()
    presorted = np.sort(
        hashes >> n_bits << n_bits | np.arange(len(hashes), dtype=hashes.dtype)
    )
    order = presorted.view(np.int64) & (2**n_bits - 1)
    return order[np.argsort(hashes[order], kind="stable")]


def hash_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and each text's offsets into those hashes, without building a vocabulary."""
    data, bounds = utf8_bytes(texts)
    data = np.pad(
        np.insert(data, bounds[:-1], ord(" ")), (0, 8), constant_values=ord(" ")
    )
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    transitions = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = transitions[::2] + 1
    lengths = transitions[1::2] - transitions[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = np.zeros(len(starts), np.uint64)
    rows = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[rows] - offset
        chunk = (
            uint64_view[starts[rows] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[rows] = mix(mix(hashes[rows], chunk), remaining_bytes)
        rows = np.flatnonzero(lengths > offset + 8)
    for row, start, length in zip(
        rows.tolist(), starts[rows].tolist(), lengths[rows].tolist()
    ):
        hashes[row] = xxhash.xxh3_64_intdigest(data[start : start + length])
    return hashes, np.searchsorted(starts, bounds + np.arange(len(bounds)))


@dataclass(frozen=True)
class Words:
    """The words of a batch, dictionary-encoded so that expensive operations run once per distinct word."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Filter out the empty strings produced by leading or trailing whitespace.
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary,
            codes[is_word],
            lengths_to_bounds(is_word)[word_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of each word's source text within the batch."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Look up each word's count or flag by vocabulary index and sum the values per text."""
        return run_sums(np.asarray(vocab_values)[self.codes], self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))
