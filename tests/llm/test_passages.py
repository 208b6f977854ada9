"""Test chaining and alignment against quadratic reference implementations, and detection of injected duplicate passages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from regulars.llm import chaining, jobs
from regulars.llm import passages as passage_search
from regulars.llm.chaining import (
    Anchor,
    align_chain,
    chain_scores,
    edit_distance,
    merge_seeds,
)
from regulars.llm.passages import PassageSearch, find_repeated_passages, remove_passages
from regulars.sources.storage import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    preserves_extra_columns,
    levenshtein,
    mutate,
    run_sql,
    split_words,
)
from tests.support import collect_rows


def test_fenwick_tree_finds_best_predecessor():
    rng = random.Random(1)
    for _ in range(100):
        positions = [rng.randrange(300) for _ in range(60)]
        anchors = merge_seeds(
            {(pos, pos + rng.choice([0, 0, 1, 9, 80]), 1) for pos in positions}, 12
        )
        expected = []
        for anchor in anchors:
            gains = [
                score
                - 0.1
                * (
                    anchor.start
                    - predecessor.end
                    + anchor.source_start
                    - predecessor.source_end
                )
                for predecessor, score in zip(anchors, expected)
                if predecessor.end <= anchor.start
                and predecessor.source_end <= anchor.source_start
            ]
            expected.append(anchor.end - anchor.start + 4 + max([0, *gains]))
        assert chain_scores(anchors, 4, 0.1)[0] == pytest.approx(expected)


def test_wavefront_edit_distance_matches_levenshtein():
    rng = random.Random(2)
    for _ in range(1500):
        left, right = (rng.choices(range(3), k=rng.randrange(12)) for _ in range(2))
        assert edit_distance(left, right) == levenshtein(left, right)


def test_alignment_extends_over_edits_unless_identity_falls_below_threshold():
    def align_with_edits(n_edits: int) -> list[tuple]:
        source = np.arange(45 + 4 * n_edits)
        text = np.where((source >= 45) & (source % 4 == 1), -1, source)
        return list(align_chain([Anchor(10, 20, 10, 20)], text, source, 0.8))

    assert align_with_edits(4) == [(Anchor(0, 61, 0, 61), pytest.approx(57 / 61))]
    assert align_with_edits(60) == [(Anchor(0, 45, 0, 45), 1.0)]


def test_long_low_identity_copy_is_not_realigned_per_anchor(monkeypatch):
    n_cells = [0]
    original_wavefronts = chaining._wavefronts

    def spy_wavefronts(text, source):
        for wavefront in original_wavefronts(text, source):
            n_cells[0] += len(wavefront)
            assert n_cells[0] < 5_000_000
            yield wavefront

    monkeypatch.setattr(chaining, "_wavefronts", spy_wavefronts)
    source = np.arange(3000)
    low_identity_copy = np.where(source % 10 >= 7, -1, source)
    assert not [
        span
        for span, _ in align_chain(
            [Anchor(i, i + 3, i, i + 3) for i in range(0, 3000, 20)],
            low_identity_copy,
            source,
            0.8,
        )
        if span.end - span.start >= 50
    ]
    high_identity_copy = np.where(source % 10 == 5, -1, source)
    assert list(align_chain([Anchor(0, 1, 0, 1)], high_identity_copy, source, 0.8)) == [
        (Anchor(0, 3000, 0, 3000), 0.9)
    ]


def _chain_matches(matches: list[tuple]) -> list[tuple]:
    columns = "doc_id", "source_doc_id", "place", "source_place", "length", "is_exact"
    batches = pa.table(dict(zip(columns, zip(*sorted(matches))))).to_batches(100)
    return sorted(
        tuple(row.values())
        for batch in PassageSearch().chains(batches)
        for row in batch.to_pylist()
    )


def test_unchainable_anchors_are_not_scored(monkeypatch):
    anchor_counts = []

    def spy_chain_scores(anchors, *costs):
        anchor_counts.append(len(anchors))
        return chain_scores(anchors, *costs)

    monkeypatch.setattr(chaining, "chain_scores", spy_chain_scores)
    chains = _chain_matches(
        [
            *((1, 0, pos, 7, 1, 0) for pos in range(500)),
            (2, 0, 0, 0, 9, 0),
            (2, 0, 20, 21, 9, 0),
        ]
    )
    assert [chain[-1] for chain in chains] == [
        *([pos, pos + 1, 7, 8] for pos in range(500)),
        [0, 9, 0, 9, 20, 29, 21, 30],
    ]
    assert anchor_counts == [2]


def test_short_chain_is_pruned_only_if_exact_matches_cover_its_extension_range():
    exact_matches = [
        (5, 0, 100, 0, 96, 1),
        (5, 1, 200, 0, 96, 1),
        (5, 2, 301, 0, 96, 1),
    ]
    isolated_matches = [
        (doc_id, 3, pos, 0, 1, 0) for doc_id in (5, 6) for pos in (154, 155, 244, 245)
    ]
    retained_chains = [
        (chain[0], chain[-1][0])
        for chain in _chain_matches(exact_matches + isolated_matches)
        if chain[1] == 3
    ]
    assert retained_chains == [
        (5, 154),
        (5, 245),
        (6, 154),
        (6, 155),
        (6, 244),
        (6, 245),
    ]


def test_batched_chaining_matches_per_pair_chaining():
    rng, matches, expected = random.Random(12), [], []
    for pair_index in range(300):
        positions = rng.choices(range(150), k=rng.choice([1, 2, 20]))
        seeds = [
            (pos, pos + rng.choice([0, 0, 1, 30]), rng.randrange(1, 20))
            for pos in positions
        ]
        anchors = []
        for offset in {source_pos - pos for pos, source_pos, _ in seeds}:
            covered = {
                pos + n
                for pos, source_pos, length in seeds
                if source_pos - pos == offset
                for n in range(length)
            }
            starts = sorted(
                pos for pos in covered if covered.isdisjoint(range(pos - 12, pos))
            )
            ends = sorted(
                pos + 1
                for pos in covered
                if covered.isdisjoint(range(pos + 1, pos + 13))
            )
            anchors += [
                Anchor(start, end, start + offset, end + offset)
                for start, end in zip(starts, ends)
            ]
        anchors.sort()
        doc_ids, chains = divmod(pair_index, 3), chaining.find_best_chains(
            anchors, 4, 0.1, 50
        )
        expected += [
            (*doc_ids, [pos for i in chain for pos in anchors[i]]) for chain in chains
        ]
        matches += [(*doc_ids, *seed, 0) for seed in seeds]
    assert sorted(
        (*chain[:2], chain[-1]) for chain in _chain_matches(matches)
    ) == sorted(expected)


@pytest.mark.parametrize("min_identity", [0.3, 0.8, 1.0])
def test_only_anchors_near_edits_are_aligned_individually(monkeypatch, min_identity):
    rng = np.random.default_rng(13)
    search = PassageSearch(min_identity=min_identity)
    rows = []
    expected = []
    for doc_id in range(400):
        source = np.arange(200, dtype="<u4") % rng.choice(np.uint32([1, 3, 200]))
        start, end, text = (
            (pos := int(rng.integers(150))),
            pos + int(rng.integers(1, 50)),
            source.copy(),
        )
        text[
            (edit_start := rng.integers(200)) : edit_start
            + rng.choice([0, 1, 4, 9, 30])
        ] = 999
        low, high = max(0, start - search.margin), end + search.margin
        rows.append(
            {"doc_id": doc_id, "source_doc_id": -1, "anchors": [start, end] * 2}
            | Anchor(low, high, low, high)._asdict()
            | {
                "words": text[low:high].tobytes(),
                "source_words": source[low:high].tobytes(),
            }
        )
        alignments = align_chain(
            [Anchor(*[start - low, end - low] * 2)],
            text[low:high],
            source[low:high],
            min_identity,
        )
        expected += [
            (doc_id, -1, *(low + offset for offset in span), identity)
            for span, identity in alignments
            if span.end - span.start >= search.min_words
        ]
    fallback_chains = []

    def spy_align_chain(chain, *args):
        fallback_chains.append(chain)
        return align_chain(chain, *args)

    monkeypatch.setattr(passage_search, "align_chain", spy_align_chain)
    passages = pa.Table.from_batches(
        search.passages([pa.RecordBatch.from_pylist(rows)])
    )
    assert sorted(tuple(row.values()) for row in passages.to_pylist()) == expected
    assert 0 < len(fallback_chains) < len(rows) / 3


def test_seeds_cover_every_window_regardless_of_batch_contents():
    search = PassageSearch()
    text = " ".join(generate_words(random.Random(3), 2000))
    (seeds,) = search.seeds(pa.array([text])).to_pylist()
    assert search.seeds(pa.array(["", "a b c", text, "d " * 40, ""])).to_pylist()[
        :3
    ] == [[], [], seeds]
    assert [seed["place"] for seed in seeds] == list(
        range(2000 - search.seed_words + 1)
    )


def test_finds_heavily_edited_passage_from_single_intact_seed(strained):
    rng, texts = random.Random(9), []
    for intact_start in range(5, 55, 5):
        source = [f"{word}{intact_start}" for word in generate_words(rng, 60)]
        edit_positions = {*range(4, intact_start, 5), *range(intact_start + 5, 60, 5)}
        texts += [
            source,
            [
                "typo" if pos in edit_positions else word
                for pos, word in enumerate(source)
            ],
        ]
    passages = find_repeated_passages(
        documents(strained, enumerate(map(" ".join, texts)))
    )
    assert collect_rows(passages, "doc_id", "source_doc_id", "start", "end") == [
        (n + 1, n, 0, 60) for n in range(0, 20, 2)
    ]


def test_finds_injected_passages_and_ignores_short_or_low_identity_copies(strained):
    rng = random.Random(4)
    source = generate_words(rng, 600)

    def pad_with_random_words(*parts: list[str]) -> list[str]:
        return [
            word for part in (*parts, []) for word in generate_words(rng, 70) + part
        ]

    low_identity_copy = [
        word if pos % 3 else "other" for pos, word in enumerate(source[:300])
    ]
    texts = {
        0: source,
        1: pad_with_random_words(mutate(rng, source[100:400], 15, ["typo"])),
        2: pad_with_random_words(source[400:500], source[:80]),
        3: pad_with_random_words(source[200:249]),
        4: pad_with_random_words(low_identity_copy),
        **{
            doc_id: pad_with_random_words(source[doc_id : doc_id + 50])
            for doc_id in range(100, 200)
        },
    }
    passages = collect_rows(
        find_repeated_passages(
            documents(strained, ((key, " ".join(text)) for key, text in texts.items()))
        )
    )
    (_, _, start, end, source_start, source_end, identity), *exact_matches = passages
    assert exact_matches == [
        (2, 0, 70, 170, 400, 500, 1.0),
        (2, 0, 240, 320, 0, 80, 1.0),
        *((doc_id, 0, 70, 120, doc_id, doc_id + 50, 1.0) for doc_id in range(100, 200)),
    ]
    n_edits = levenshtein(texts[1][start:end], source[source_start:source_end])
    assert end - start > 280 and 0.9 < identity <= 1 - n_edits / max(
        end - start, source_end - source_start
    )


def test_earlier_fragments_do_not_mask_passage_source(strained):
    rng, texts, expected = random.Random(6), [], []
    for n_words in [*range(50, 62), 200]:
        passage = generate_words(rng, n_words)
        fragments = [passage[pos : pos + 30] for pos in range(0, n_words, 4)]
        texts += [
            generate_words(rng, 20) + part + generate_words(rng, 20)
            for part in (*fragments, passage, passage)
        ]
        expected.append((len(texts) - 1, len(texts) - 2, 20, 20 + n_words))
    passages = find_repeated_passages(
        documents(strained, enumerate(map(" ".join, texts)))
    )
    assert collect_rows(passages, "doc_id", "source_doc_id", "start", "end") == expected


def test_fragments_just_below_min_length_do_not_mask_exact_duplicate(strained):
    rng, texts, expected = random.Random(10), [], []
    for n_words in range(39, 50):
        passage = [f"{word}{n_words}" for word in generate_words(rng, 60)]
        texts += [
            *(passage[pos : pos + n_words] for pos in range(61 - n_words)),
            passage,
            passage,
            passage,
        ]
        expected += [(len(texts) - offset, len(texts) - 3, 0, 60) for offset in (2, 1)]
    passages = find_repeated_passages(
        documents(strained, enumerate(map(" ".join, texts)))
    )
    assert collect_rows(passages, "doc_id", "source_doc_id", "start", "end") == expected


def test_finds_edited_passage_when_all_its_phrases_are_frequent(strained):
    rng = random.Random(8)
    passage = generate_words(rng, 150)
    phrases = [passage[pos : pos + 9] for pos in range(146)]
    earlier_texts = [
        generate_words(rng, 12) + phrase + generate_words(rng, 12)
        for phrase in 8 * phrases
    ]
    edited = [word if pos % 20 != 19 else "typo" for pos, word in enumerate(passage)]
    passages = find_repeated_passages(
        documents(strained, enumerate(map(" ".join, [*earlier_texts, passage, edited])))
    )
    assert collect_rows(passages, "doc_id", "source_doc_id", "start", "end") == [
        (len(earlier_texts) + 1, len(earlier_texts), 0, 150)
    ]


def test_each_run_of_a_repeated_word_is_matched_to_a_source(spark):
    short_runs_text = " ".join(
        "la " * 20 + word for word in generate_words(random.Random(7), 30)
    )
    docs = documents(
        spark, enumerate([short_runs_text, "la " * 90, "pause ".join(["la " * 80] * 9)])
    )
    result = remove_passages(docs, find_repeated_passages(docs))
    (last_doc,) = result.filter("doc_id = 2").collect()
    assert "la" not in last_doc.text and 1 in last_doc.source_doc_ids


def test_removes_periodic_text_longer_than_its_source(spark):
    patterns = [
        generate_words(random.Random(period), period) for period in (1, 3, 7, 30)
    ]
    texts = [
        " ".join((pattern * n_words)[:n_words])
        for n_words in (80, 2000)
        for pattern in patterns
    ]
    docs = documents(spark, enumerate(texts))
    removed_counts = collect_rows(
        remove_passages(docs, find_repeated_passages(docs)), "doc_id", "n_removed_words"
    )
    assert [(n_words > 0, n_words > 1950) for _, n_words in removed_counts] == [
        (False, False)
    ] * 4 + [(True, True)] * 4
    assert [n_words for _, n_words in removed_counts[4:]] == [2000] * 4


def test_deduplicates_passages_within_a_document(strained):
    first, second, third, short, other = (
        [f"{letter}{pos}" for pos in range(60)] for letter in "abcde"
    )
    edited = ["typo" if pos % 10 == 5 else word for pos, word in enumerate(third)]
    texts = [
        first + other + first,
        second * 4,
        third + ["pause"] + edited,
        short[:49] * 2,
    ]
    docs = documents(strained, enumerate(map(" ".join, texts)))
    result = collect_rows(
        remove_passages(docs, find_repeated_passages(docs)),
        "doc_id",
        "text",
        "source_doc_ids",
    )
    expected = [
        (first + other, [0]),
        (second, [1]),
        (third + ["pause"], [2]),
        (texts[3], []),
    ]
    assert [(text.split(), sources) for _, text, sources in result] == expected


def test_no_intermediate_table_has_a_row_per_word(spark, monkeypatch):
    row_counts, original_store = [], Scratch.store

    def spy_store(self, *args):
        stored_df = original_store(self, *args)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Scratch, "store", spy_store)
    text = " ".join(f"w{pos}" for pos in range(5000))
    passages = find_repeated_passages(documents(spark, enumerate([text] * 10)))
    assert collect_rows(passages, "doc_id", "source_doc_id", "start", "end") == [
        (n, 0, 0, 5000) for n in range(1, 10)
    ]
    assert max(row_counts) < 2500


def test_longer_seeds_are_built_from_one_row_per_block(spark, monkeypatch):
    row_counts = []
    original_repeated_runs = passage_search.repeated_runs

    def spy_repeated_runs(df, *args):
        row_counts.append(df.count())
        return original_repeated_runs(df, *args)

    monkeypatch.setattr(passage_search, "repeated_runs", spy_repeated_runs)
    docs = documents(spark, enumerate(["la " * 2000] * 2))
    result = remove_passages(docs, find_repeated_passages(docs))
    assert collect_rows(result.filter("doc_id = 1"), "n_removed_words") == [(2000,)]
    assert max(row_counts) <= 2


def test_context_words_are_not_fetched_for_spurious_matches(strained, monkeypatch):
    rng = random.Random(11)
    chain_counts = []
    original_with_words = passage_search._with_words

    def spy_with_words(chains, n_chains, texts):
        chain_counts.append(chains.count())
        return original_with_words(chains, n_chains, texts)

    monkeypatch.setattr(passage_search, "_with_words", spy_with_words)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=500)) for _ in range(100)]
    passages = find_repeated_passages(
        documents(strained, enumerate([*texts, texts[7]]))
    )
    assert collect_rows(passages, "doc_id", "source_doc_id", "start", "end") == [
        (100, 7, 0, 500)
    ]
    assert sum(chain_counts) < 50


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(5), 60_000))
    repetitive_text = "la " * 90
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, f"é before\n{long_text}\tafter 😀"),
        (11, f"é before\n{long_text}\tafter 😀"),
        (12, repetitive_text),
        (13, repetitive_text),
        (None, repetitive_text),
    ]
    docs = documents(spark, rows)
    passages = find_repeated_passages(docs)
    assert collect_rows(passages, "doc_id", "source_doc_id", "start", "end")[0] == (
        11,
        10,
        2,
        60_002,
    )
    result = remove_passages(docs, passages)
    changed = result.filter("n_removed_words > 0").select(
        "doc_id", "text", "n_removed_words", "source_doc_ids"
    )
    assert collect_rows(changed) == [
        *[(11, "é before\nafter 😀", 60_000, [10])] * 2,
        (13, "", 90, [12]),
    ]
    unchanged = result.filter("n_removed_words = 0").select("doc_id", "text")
    assert set(collect_rows(unchanged)) == {
        row for row in rows if row[0] not in (11, 13)
    }
    assert preserves_extra_columns(result)
    assert remove_passages(
        docs.limit(0), find_repeated_passages(docs.limit(0))
    ).isEmpty()


def test_job_removes_duplicate_passages_from_sample_documents(spark, medium_dir):
    result = {
        row.doc_id: row
        for row in jobs.deduplicated_passages(spark, medium_dir).collect()
    }
    seen, n_repeated = set(), 0
    for doc_id, text in run_sql(
        medium_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        words, row = split_words(text), result[doc_id]
        long_ngrams, short_ngrams = (
            [hash(tuple(words[pos : pos + n])) for pos in range(len(words) - n + 1)]
            for n in (50, 5)
        )
        first_positions = {}
        starts = [
            pos
            for pos, ngram in enumerate(long_ngrams)
            if ngram in seen or pos - first_positions.setdefault(ngram, pos) >= 50
        ]
        repeated_positions = {pos + offset for pos in starts for offset in range(50)}
        assert (
            len(repeated_positions)
            <= row.n_removed_words
            == len(words) - len(split_words(row.text))
        )
        assert (row.text == text) == (not row.source_doc_ids)
        assert (
            set(row.source_doc_ids) <= {doc_id}
            or len(seen.intersection(short_ngrams)) >= 10
        )
        assert (
            doc_id not in row.source_doc_ids
            or len(short_ngrams) - len(set(short_ngrams)) >= 10
        )
        seen.update(long_ngrams, short_ngrams)
        n_repeated += len(repeated_positions)
    assert n_repeated > 10_000
