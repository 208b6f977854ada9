"""Test sequence packing against a naive best-fit reference and check that token IDs round-trip exactly."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regulars.llm import jobs, tokens
from regulars.llm.packing import OpenSequenceTree, pack_documents, place_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, run_sql
from tests.support import collect_rows

FRAGMENTS = [
    *"aZé İJ̌́ßΣ漢😀1.,!?;:'\t\n\x1c\x85 ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def definition(name: str = tokens.DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize("remembered_bytes", [200, 10**8])
def test_encoder_matches_reference_tokenizer(name, remembered_bytes, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", remembered_bytes)
    monkeypatch.setattr(tokens, "_WORDS_PER_CALL", 2)
    encoder = tokens.Encoder(definition(name))
    tokenizer = Tokenizer.from_str(definition(name))

    @settings(deadline=None, max_examples=200, database=None)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_ids_match(texts: list[str]) -> None:
        ids, counts = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected

    assert_ids_match()


@pytest.mark.parametrize("window", [1, 8, 100, 2048])
def test_open_sequence_tree_selects_best_fit(window):
    rng = random.Random(window)
    tree = OpenSequenceTree(window)
    capacities = {}
    for length in rng.choices(range(1, window + 1), k=600):
        best_fit_capacity = min(
            (capacity for capacity in capacities.values() if capacity >= length),
            default=window,
        )
        sequence_id, offset = tree.place(length)
        assert (
            capacities.get(sequence_id, window) == best_fit_capacity == window - offset
        )
        capacities[sequence_id] = best_fit_capacity - length


def test_sharded_packing_is_dense_and_independent_of_row_order(strained):
    pieces = strained.range(6000).withColumns(
        {"length": F.pmod(F.hash("id"), F.lit(90)) + 1, "shard": F.lit(0)}
    )
    placements = place_pieces(pieces, window=128, shard_pieces=1000)
    sequence_lengths = [
        total
        for _, total in collect_rows(placements.groupBy("sequence_id").sum("length"))
    ]
    assert max(sequence_lengths) == 128 and np.mean(sequence_lengths) > 0.98 * 128
    assert collect_rows(
        place_pieces(pieces.repartition(5), window=128, shard_pieces=1000)
    ) == collect_rows(placements)
    with pytest.raises(ValueError, match="no length from 1 to 64"):
        place_pieces(pieces, window=64)


def test_packing_round_trips_edge_case_rows(spark, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "One"),
        (None, "no id"),
        (20, generate_text(random.Random(1), 5000)),
    ]
    unpacked = defaultdict(list)
    for sequence in pack_documents(
        documents(spark, rows), window=48, pad_id=7
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        n_padding = 0 if sequence.n_tokens.bit_count() == 1 else 48 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [7] * n_padding
        for doc_id, start, end in zip(
            sequence.doc_ids,
            sequence.offsets,
            [*sequence.offsets[1:], sequence.n_tokens],
        ):
            unpacked[doc_id].append(ids[start:end])
    for doc_id, text in rows:
        ids = ids_of(text)
        for start in range(0, len(ids), 48):
            unpacked[doc_id].remove(ids[start : start + 48])
    assert not any(unpacked.values())
    assert pack_documents(documents(spark, [])).isEmpty()


def test_job_packs_every_token_exactly_once(spark, small_dir, ids_of):
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in run_sql(small_dir, "SELECT doc_id, text FROM documents")
    }
    pieces = jobs.packed_pieces(spark, small_dir).collect()
    packed_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) == 2048
        and np.mean(list(sequence_lengths.values())) > 0.98 * 2048
    )
