"""Test line deduplication against a brute-force reference that compares each line with all earlier lines."""

import random
import re

import pytest
from pyspark.sql import functions as F

from regulars.llm import jobs
from regulars.llm.edit_distance import (
    bigram_parities,
    bounded_edit_distance,
    may_be_within,
)
from regulars.llm.lines import LineDedupRule, remove_repeated_lines
from regulars.sources.storage import Scratch
from regulars.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    preserves_extra_columns,
    levenshtein,
    mutate,
    run_sql,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

RESULT_COLUMNS = ("doc_id", "text", "n_exact_copies", "n_near_copies")


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    for i, (left_char, right_char) in enumerate(zip(left, right)):
        if left_char != right_char:
            return any(
                is_within_edit_distance(left[i + a :], right[i + b :], max_edits - 1)
                for a, b in ((0, 1), (1, 0), (1, 1))
            )
    return True


def reference_dedup(texts: dict[int, str], rule: LineDedupRule) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            candidates = (
                other
                for other in seen
                if min(len(line), len(other)) >= rule.min_near_length
            )
            if len(line.strip(" ")) < rule.min_length and not any(
                map(str.isalnum, line)
            ):
                retained_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any(
                is_within_edit_distance(line, other, rule.max_edits)
                for other in candidates
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.add(line)
        rows.append((doc_id, "\n".join(retained_lines), n_exact, n_near))
    return rows


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_bounded_edit_distance_matches_full_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    pairs = [("", ""), ("", "a"), ("a", "")]
    for _ in range(1200):
        alphabet = rng.choice(["a", "ab", "abé😀 xyz"])
        left = rng.choices(alphabet, k=rng.choice([1, 3, 10, 70]))
        pairs.append(
            (
                "".join(left),
                "".join(mutate(rng, left, rng.randint(0, max_edits + 3), alphabet)),
            )
        )
    left, right = F.col("left"), F.col("right")
    result = create_small_table(spark, pairs, "left string, right string").select(
        "*",
        bounded_edit_distance(left, right, max_edits),
        may_be_within(bigram_parities(left), bigram_parities(right), max_edits),
    )
    for left_text, right_text, distance, is_candidate in result.collect():
        assert distance == min(levenshtein(left_text, right_text), max_edits + 1)
        assert is_candidate or distance > max_edits


@pytest.mark.parametrize(
    ("rule", "crowded_rows"),
    [(LineDedupRule(), 1000), (LineDedupRule(), 3), (LineDedupRule(max_edits=3), 20)],
)
def test_finds_all_near_duplicates_at_any_length_and_offset(
    strained, rule, crowded_rows
):
    rng, lines = random.Random(5), []
    for length in [*range(18, 70), 150, 190]:
        alphabet = rng.choice(["ab", "abcdé😀 fgh"])
        base = rng.choices(alphabet, k=length)
        lines += [
            "".join(mutate(rng, base, rng.randint(0, 4), alphabet))
            for _ in range(length // 100 * 90 + 6)
        ]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::40]) for doc_id in range(40)}
    result = remove_repeated_lines(
        documents(strained, texts.items()), rule, crowded_rows, tile_rows=2
    )
    assert_same_rows(result.select(*RESULT_COLUMNS), reference_dedup(texts, rule))


def test_handles_edge_case_rows(spark):
    line = "a line that several documents hold"
    long_line = generate_text(random.Random(6), 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{line}\n\n}}\n{line}\n}}"),
        (21, line),
        (22, f"{line}!\r\n{long_line}"),
        (23, f"x{long_line[:-1]}\nend"),
        (23, f"x{long_line[:-1]}\nend"),
        (None, line),
    ]
    docs = documents(spark, rows).withColumn("n_near_copies", F.lit("replaced"))
    result = remove_repeated_lines(docs)
    expected = [
        *((doc_id, text, 0, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (20, f"{line}\n\n}}\n}}", 1, 0),
        (21, "", 1, 0),
        (22, long_line, 0, 1),
        (23, "end", 0, 1),
        (23, "end", 0, 1),
        (None, line, 0, 0),
    ]
    assert_same_rows(result.select(*RESULT_COLUMNS), expected)
    assert preserves_extra_columns(result)
    assert remove_repeated_lines(docs.limit(0)).isEmpty()


def test_removes_short_exact_duplicates_only_if_they_contain_alphanumerics(spark):
    texts = ["Home\n\n}\né\n7\nHome\n----------", "Home\nHome!\n\n}\né\n7\n----------"]
    result = remove_repeated_lines(documents(spark, enumerate(texts)))
    assert_same_rows(
        result.select(*RESULT_COLUMNS),
        [(0, "Home\n\n}\né\n7\n----------", 1, 0), (1, "Home!\n\n}", 4, 0)],
    )


def test_rule_rejects_max_edits_too_large_for_min_near_length():
    with pytest.raises(ValueError, match="at least 29"):
        LineDedupRule(max_edits=5)


def test_job_matches_reference_without_python_udfs(spark, small_dir, monkeypatch):
    plans, original_store = [], Scratch.store
    monkeypatch.setattr(
        Scratch,
        "store",
        lambda self, df, *args: plans.append(get_physical_plan(df))
        or original_store(self, df),
    )
    result = jobs.deduplicated_lines(spark, small_dir)
    assert collect_rows(result) == reference_dedup(
        dict(run_sql(small_dir, "SELECT doc_id, text FROM documents")), LineDedupRule()
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result)]),
    )
