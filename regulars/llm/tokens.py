"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regulars.llm.batches import (
    lengths_to_bounds,
    concat_ranges,
    run_sums,
    chunk_text_batches,
    utf8_bytes,
)
from regulars.llm.words import Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 8 << 20
_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 128
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_MARK = np.isin(np.arange(256), list(b".,;:!?"))
_PROBE = " It's  a\tb,\nc 12 \r\n(d) é\x0b.\x0cso; e.g. what?! To: this... "


def _separate_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space between an ASCII letter and trailing punctuation to greatly reduce the distinct word count."""
    data, bounds = utf8_bytes(texts)
    positions = np.flatnonzero(_IS_MARK.take(data))
    positions = positions[_IS_LETTER[data[positions - 1]]]
    buffers = (bounds + np.searchsorted(positions, bounds)).astype(np.int32), np.insert(
        data, positions, ord(" ")
    )
    return pa.Array.from_buffers(
        pa.string(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )


class Encoder:
    """A batch tokenizer with a word-level cache.

    A tokenizer that discards whitespace gives a word the same token IDs in any context. In that case each word is
    encoded once and cached, up to `_REMEMBERED_BYTES`, which is several times faster than encoding full texts. A
    probe string determines whether the tokenizer supports this.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, ID_TYPE)
        self._lengths = np.zeros(0, np.int32)
        probe = pa.array([_PROBE])
        self._by_word = np.array_equal(
            self._encode_running_text(probe)[0], self._encode_by_word(probe)[0]
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count per text."""
        return (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_running_text(texts)
        )

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _encode_running_text(
        self, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids_of(text) for text in texts.to_pylist()]
        return np.concatenate([np.zeros(0, ID_TYPE), *encoded]), np.fromiter(
            map(len, encoded), np.int64
        )

    def _encode_by_word(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(_separate_punctuation(texts))
        cache_indices = self._places_of(words.vocabulary)
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[
            np.argsort(np.asarray(pc.utf8_is_alpha(words.vocabulary.take(misses))))
        ]
        new_words, cache_indices[misses] = words.vocabulary.take(misses), len(
            self._words
        ) + np.arange(len(misses))
        parts = [
            self._encode_words(new_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        ids, lengths = map(np.concatenate, zip((self._ids, self._lengths), *parts))
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids, self._lengths = (
                pa.concat_arrays([self._words, new_words]),
                ids,
                lengths,
            )
        starts = lengths_to_bounds(lengths)[cache_indices][words.codes]
        lengths = lengths[cache_indices][words.codes]
        return ids[concat_ranges(starts, lengths)], run_sums(lengths, words.bounds)

    def _places_of(self, vocabulary: pa.StringArray) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss. The hash table is built on the small batch vocabulary."""
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices[vocab_indices[hits]] = hits
        return cache_indices

    def _encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count per word.

        Alphabetic words are encoded as a single string, which is twice as fast, provided that the word boundaries
        can be recovered from end-of-word tokens.
        """
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        if pc.all(pc.utf8_is_alpha(words)).as_py():
            ids = self._ids_of(" ".join(word_list))
            if len(ends := np.flatnonzero(self._ends_word[ids])) == len(word_list):
                return ids, np.diff(ends, prepend=-1).astype(np.int32)
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, int), minlength=len(word_list)
        )
        return np.array(encoding.ids, ID_TYPE), lengths.astype(np.int32)


def _cut(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, window: int
) -> pa.RecordBatch:
    n_pieces = -(-token_counts // window)
    doc_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
    starts = window * concat_ranges(np.zeros_like(token_counts), n_pieces)
    lengths = np.minimum(token_counts[doc_indices] - starts, window)
    offsets = (ID_TYPE.itemsize * lengths_to_bounds(lengths)).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        token_counts[doc_indices],
        packed,
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the tokens into full windows plus a remainder.

    Each piece is a `(doc_id, start, length, doc_tokens, ids)` row, with `ids` packed as little-endian uint32 values.
    `tokenizer_file` is read on the driver and defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    A null or empty text produces only `end_id`. Every row is treated as a document, even if its ID is null or
    duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = broadcast_state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"])
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            ids, token_counts = state["encoder"].encode(chunk["text"])
            yield _cut(
                chunk["doc_id"],
                np.insert(ids, np.cumsum(token_counts), end_id),
                token_counts + 1,
                window,
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )
