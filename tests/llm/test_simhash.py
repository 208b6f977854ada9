"""Test SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import string

import numpy as np
import pytest
import xxhash

from regulars.llm import jobs, simhash
from regulars.llm.components import connected_components
from regulars.sources.storage import Scratch
from regulars.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    preserves_extra_columns,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, collect_as_dict, collect_rows

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None) -> int:
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    components = {}
    for root_id in sorted(fingerprints):
        stack = [root_id]
        while stack:
            if (node := stack.pop()) not in components:
                components[node], fingerprint = root_id, fingerprints[node]
                stack += [
                    other
                    for other, value in fingerprints.items()
                    if (fingerprint ^ value).bit_count() <= max_distance
                ]
    return components


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def generate_random_walk_fingerprints(n_walks: int, n_steps: int) -> list[int]:
    rng, fingerprints = random.Random(1), []
    for _ in range(n_walks):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(n_steps):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    rng.shuffle(fingerprints)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9, 40])
def test_bit_planes_find_exactly_the_pairs_within_hamming_radius(radius):
    fingerprints = generate_random_walk_fingerprints(6, 40)
    starts = np.arange(len(fingerprints)) // 2
    stops = np.minimum(np.arange(len(fingerprints)) + 70, len(fingerprints))
    batches = simhash.BitPlanes(np.array(fingerprints, np.uint64)).close_pairs(
        starts, stops, radius
    )
    candidate_pairs = (
        (i, j) for i in range(len(fingerprints)) for j in range(starts[i], stops[i])
    )
    expected = [
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert [pair for batch in batches for pair in zip(*batch)] == expected


@pytest.mark.parametrize("n_fingerprints", [10, 10**8, 10**11])
def test_any_three_flipped_bits_are_excluded_by_at_least_one_table_mask(n_fingerprints):
    masks = simhash.table_masks(n_fingerprints, 3)
    rng = random.Random(2)
    assert (
        min((mask % 2**64).bit_count() for mask in masks)
        >= n_fingerprints.bit_length() - 12
    )
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not mask & flipped_bits for mask in masks)


def test_tiling_skewed_buckets_preserves_components(strained):
    fingerprints = dict(
        enumerate(
            generate_random_walk_fingerprints(8, 30)
            + [7 * n for n in range(150)]
            + [99] * 300
        )
    )
    df = create_small_table(
        strained,
        zip(fingerprints, map(signed, fingerprints.values())),
        "doc_id long, fingerprint long",
    )
    assert collect_as_dict(
        simhash.group_fingerprints(df, tile_rows=4), "doc_id", "component_id"
    ) == reference_components(fingerprints)


def test_connected_components_spanning_multiple_tasks(strained):
    path = random.Random(3).sample(range(1, 120), 119)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 460)),
        (900, 901),
        (901, 900),
        (7, 7),
    ]
    with Scratch(strained) as scratch:
        labels = connected_components(
            create_small_table(strained, edges, "a long, b long"),
            scratch,
            links_per_task=70,
        )
        expected = (
            dict.fromkeys(path, 1)
            | dict.fromkeys([*range(400, 460), 500], 400)
            | {900: 900, 901: 900}
        )
        assert collect_as_dict(labels, "node", "label") == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(4), 30_000)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "ONE two", long_text, long_text + " more"])
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, signed(fingerprints[doc_id]), root_id)
        for doc_id, root_id in reference_components(fingerprints).items()
    ]
    docs = documents(spark, [*texts.items(), (3, "One"), (None, "one")])
    assert_same_rows(
        simhash.near_duplicate_groups(docs),
        [
            *expected,
            (3, signed(fingerprints[3]), 3),
            (None, signed(fingerprints[3]), 3),
        ],
    )
    deduped_docs = simhash.drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns and preserves_extra_columns(
        deduped_docs
    )
    assert collect_rows(deduped_docs, "doc_id") == sorted(
        {(root_id,) for _, _, root_id in expected}
    )
    assert simhash.near_duplicate_groups(docs.limit(0)).isEmpty()


def test_job_matches_reference_on_sample_documents(spark, small_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in run_sql(small_dir, "SELECT doc_id, text FROM documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root_id)
        for doc_id, root_id in reference_components(fingerprints).items()
    ]
    assert_same_rows(jobs.near_duplicate_groups(spark, small_dir), expected)
