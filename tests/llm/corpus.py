"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm.expressions import WORD_PATTERN
from regulars.sources.tables import create_small_table

# Texts that tend to break operators: null, blank, very short, unusual whitespace and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one  TWO",
    "\n lead and\ttrail \n\n",
    "École ÉCOLE naïve 😀 x y a b \x1c end\x00.",
    "12345 -- 678",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row score bucket fingerprint component_id copies size statistics kept spans line firsts cut length".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_words(
    rng: random.Random, n_words: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of `(doc_id, text, ...)` rows, plus columns that test for name collisions."""
    df = create_small_table(
        spark,
        rows,
        "doc_id long, text string" + (f", {extra_schema}" if extra_schema else ""),
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS}).coalesce(
        3
    )


def preserves_extra_columns(result: DataFrame) -> bool:
    return result.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        tuple(CONFLICTING_COLUMNS)
    ]


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        return connection.execute(sql).fetchall()


def levenshtein(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_item != right_item),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def mutate(
    rng: random.Random, items: Sequence, n_edits: int, alphabet: Sequence
) -> list:
    """Return a copy of `items` with `n_edits` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(n_edits):
        pos = rng.randrange(len(items) + 1)
        n_removed, n_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[pos : pos + n_removed] = rng.choices(alphabet, k=n_added)
    return items
