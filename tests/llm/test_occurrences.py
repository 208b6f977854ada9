"""Test seed first-occurrence lookup and the passage search array helpers against plain Python references."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa

from regulars.llm.batches import CHUNK_BYTES
from regulars.llm.chaining import prefix_lcs_lengths
from regulars.llm.groups import StagingTables
from regulars.llm.occurrences import repeated_runs
from regulars.llm.passages import PassageSearch
from regulars.llm.words import argsort_hashes, hash_words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words
from tests.support import collect_rows


def test_maps_every_repeated_seed_to_its_first_occurrence(strained):
    rng = random.Random(1)
    texts = {
        doc_id: rng.choices("abcd", k=rng.randrange(90))
        for doc_id in [-(2**63), *range(40), 2**63 - 1]
    }
    seeds = [
        (doc_id, pos, tuple(text[pos : pos + 5]))
        for doc_id, text in texts.items()
        for pos in range(len(text) - 4)
    ]
    counts = Counter(seed for _, _, seed in seeds)
    first_seen = {}
    expected = [
        (doc_id, pos, *first_seen.setdefault(seed, (doc_id, pos)))
        for doc_id, pos, seed in seeds
        if counts[seed] > 1
    ]
    docs = documents(
        strained, ((doc_id, " ".join(text)) for doc_id, text in texts.items())
    )
    seed_extractors = [
        partial(PassageSearch().short_seeds, part=part, n_parts=2) for part in range(2)
    ]
    with StagingTables(strained) as staging:
        runs = collect_rows(
            repeated_runs(docs, seed_extractors, 11 * CHUNK_BYTES, staging)
        )
    assert [
        (doc_id, pos + i, source_id, source_pos + i)
        for doc_id, pos, source_id, source_pos, length in runs
        for i in range(length)
    ] == expected


def test_word_hashes_match_only_for_equal_words():
    variants = ["x" * n + suffix for n in range(60) for suffix in ("a", "A", "\0", "é")]
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + variants
        + [sep.join(variants) for sep in " \t\n\v\f\r"]
    )
    hashes, offsets = hash_words(pa.array(["left out", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.astype(np.uint32)))
        == len(set(zip(words, hashes)))
    )


def test_argsort_orders_hashes_differing_only_in_low_bits():
    hashes = np.random.default_rng(2).integers(-50, 50, 1000)
    for values in (hashes, hashes.view(np.uint64), hashes[:0]):
        assert (
            argsort_hashes(values).tolist()
            == np.argsort(values, kind="stable").tolist()
        )


def test_prefix_lcs_lengths_match_dynamic_programming_reference():
    texts, sources = np.random.default_rng(3).integers(0, 4, (2, 12, 200))
    for text, source, actual in zip(
        texts.T, sources.T, prefix_lcs_lengths(texts, sources).T
    ):
        dp = np.zeros((13, 13), int)
        for i, j in np.ndindex(12, 12):
            dp[i + 1, j + 1] = max(
                dp[i, j + 1], dp[i + 1, j], dp[i, j] + (text[i] == source[j])
            )
        assert actual.tolist() == dp[:, -1].tolist()
