"""Exact and near-duplicate line removal, using only DataFrame operations.

Near duplicates are found with a segment-partition join (Li et al., "Pass-Join", 2011): if a line is split into
`max_edits + 1` segments, every line within that edit distance contains one of them unchanged, at a nearby position.
Only segment hashes are shuffled. The text is joined back for the few lines that share a hash.

Templated lines create a hot bucket for the template's fixed text. Hot buckets are split by re-indexing each line
under the segments that are rarest among those lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.llm.edit_distance import (
    bigram_parities,
    bounded_edit_distance,
    may_be_within,
)
from regulars.llm.expressions import let
from regulars.llm.groups import (
    StagingTables,
    filter_shared_buckets,
    tile_count,
    with_group_aggregates,
)

# Segment widths are quantized so that lines of similar length usually share a width and probe only one index.
_WIDTH_STEP = 4
# Bucket sizes at which parity filtering and rebucketing, respectively, cost less than the comparisons they save.
_PARITY_FILTER_THRESHOLD = 8
HOT_BUCKET_ROWS = 10_000
_FINE_PER_SEGMENT = 8
# A task streams the probe side but buffers the index side, so probe tiles can be larger.
_PROBES_PER_INDEXED = 16
_LINE_KEY = ["doc_id", "line_no"]


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for treating lines as duplicates. Lengths are in code points.

    A line with a letter or digit can be an exact duplicate at any length. Other lines, such as blank lines or braces,
    are treated as formatting and kept if their trimmed length is below `min_length`. Near duplicates require both
    lines to reach `min_near_length`, since a few edits can turn a shorter line into an unrelated one.
    """

    max_edits: int = 2
    min_length: int = 10
    min_near_length: int = 24

    def __post_init__(self) -> None:
        if self.min_near_length < (
            required_length := _WIDTH_STEP * (self.max_edits + 1) + self.max_edits
        ):
            raise ValueError(
                f"{self.max_edits} edits need a min_near_length of at least {required_length}"
            )

    def applies_to(self, line: Column) -> Column:
        return (F.length(F.trim(line)) >= self.min_length) | line.rlike(r"[\p{L}\p{N}]")

    def segment_width(self, length: Column) -> Column:
        return (length / (_WIDTH_STEP * (self.max_edits + 1))).cast("int") * _WIDTH_STEP

    def _substrings(
        self, line: Column, length: Column, width: Column
    ) -> Iterator[tuple[int, Column]]:
        """Yield `(shift, hash)` for each substring that could match a near duplicate's segment of this width.

        Segments are aligned to both ends, leaving any remainder in the middle. At least one unchanged segment has no
        more edits than segments on either side of it, which bounds its shift relative to the nearer end.
        """
        for n_before in range(self.max_edits + 1):
            n_after = self.max_edits - n_before
            start = (
                n_before * width
                if n_before <= n_after
                else length - (n_after + 1) * width
            )
            for shift in range(-min(n_before, n_after), min(n_before, n_after) + 1):
                yield shift, F.xxhash64(
                    F.lit(n_before), F.substr(line, start + (shift + 1), width)
                )

    def probes(self, line: Column, length: Column) -> Column:
        """Return the buckets to probe for near duplicates. The line is indexed under the first `max_edits + 1`."""
        width, min_width, max_width = (
            self.segment_width(length + sign * self.max_edits) for sign in (0, -1, 1)
        )
        by_shift = sorted(
            self._substrings(line, length, width), key=lambda pair: abs(pair[0])
        )
        buckets = F.array(*(bucket for _, bucket in by_shift))
        alt_buckets = F.array(
            *(
                bucket
                for _, bucket in self._substrings(
                    line, length, min_width + max_width - width
                )
            )
        )
        return F.when(
            length >= self.min_near_length,
            F.concat(
                buckets, F.when(min_width < max_width, alt_buckets).otherwise(F.array())
            ),
        )


def _first_occurrences(texts: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return `(doc_id, line_no, probes)` for each line's first occurrence, deduplicating on a 128-bit hash."""
    line = F.col("line")
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    occurrence = F.struct(
        "doc_id", "line_no", rule.probes(line, F.col("length")).alias("probes")
    )
    return (
        lines.filter(rule.applies_to(line))
        .withColumn("length", F.length(line))
        .select(
            F.xxhash64(line).alias("high"),
            F.xxhash64("length", line).alias("low"),
            occurrence.alias("place"),
        )
        .groupBy("high", "low")
        .agg(F.min("place").alias("first"))
        .select("first.*")
    )


def _filter_indexed_buckets(entries: DataFrame, n_rows: int) -> DataFrame:
    """Keep entries in shared buckets with at least one indexed entry, adding `bucket_size` and `n_indexed`."""
    return filter_shared_buckets(
        entries, n_rows, n_indexed=F.count_if("indexed")
    ).filter(F.col("n_indexed") > 0)


def _find_candidate_lines(
    texts: DataFrame, distinct_lines: DataFrame, n_probes: int, rule: LineDedupRule
) -> DataFrame:
    """Return the lines that share a bucket with another line, with their text and shared bucket `entries`."""
    probes = distinct_lines.select(
        "doc_id", "line_no", F.posexplode("probes").alias("place", "bucket")
    )
    entries = probes.withColumn("indexed", F.col("place") <= rule.max_edits).drop(
        "place"
    )
    candidates_by_doc = (
        _filter_indexed_buckets(entries, n_probes)
        .repartition("doc_id")
        .groupBy("doc_id", "line_no")
        .agg(
            F.collect_list(
                F.struct("bucket", "indexed", "bucket_size", "n_indexed")
            ).alias("entries")
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("line_no", "entries")).alias("wanted"))
    )

    def add_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda candidate: candidate.withField(
                "line", F.get(lines, candidate["line_no"])
            ),
        )

    parities = F.when(
        F.array_max("entries.bucket_size") >= _PARITY_FILTER_THRESHOLD,
        bigram_parities(F.col("line")),
    )
    return (
        texts.join(candidates_by_doc, "doc_id")
        .select("doc_id", F.inline(let(F.split("text", "\n"), add_line_text)))
        .withColumns({"length": F.length("line"), "parities": parities})
    )


def _build_fine_probes(lines: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Hash each line's fine-grained segments at every shift, for each segment width its near duplicates may use."""
    width, length = F.col("width"), F.col("length")
    widths = [rule.segment_width(length + sign * rule.max_edits) for sign in (-1, 1)]
    fine_width = F.greatest(F.lit(_WIDTH_STEP), (width / _FINE_PER_SEGMENT).cast("int"))
    last_segment = ((length + rule.max_edits) / fine_width).cast("int") - 1
    start = fine_width * F.col("segment") + F.col("shift")
    return (
        lines.withColumn("width", F.explode(F.array_distinct(F.array(*widths))))
        .withColumn("segment", F.explode(F.sequence(F.lit(0), last_segment)))
        .withColumn(
            "shift",
            F.explode(F.sequence(F.lit(-rule.max_edits), F.lit(rule.max_edits))),
        )
        .filter(start.between(0, length - fine_width))
        .select(
            *_LINE_KEY,
            F.xxhash64(width, "segment", F.substr("line", start + 1, fine_width)).alias(
                "bucket"
            ),
            ((width == rule.segment_width(length)) & (F.col("shift") == 0)).alias(
                "is_own"
            ),
        )
    )


def _rebucket_by_rare_segments(
    lines: DataFrame, rule: LineDedupRule, stages: StagingTables
) -> DataFrame:
    """Assign lines to finer buckets such that every near-duplicate pair still shares a bucket.

    Any `max_edits + 1` disjoint segments suffice, so each line is indexed under its rarest ones and probes with all.
    """
    probes, metrics = stages.store_measured(
        _build_fine_probes(lines, rule), n=F.count("*")
    )
    rarity_rank = F.dense_rank().over(
        Window.partitionBy(*_LINE_KEY, "is_own").orderBy("bucket_size", "bucket")
    )
    indexed = (F.col("is_own") & (rarity_rank <= rule.max_edits + 1)).alias("indexed")
    counted = with_group_aggregates(
        probes, metrics["n"], "bucket", bucket_size=F.count("*")
    )
    entries = stages.store(
        counted.select(*_LINE_KEY, "bucket", "bucket_size", indexed).filter(
            F.col("bucket_size") > 1
        )
    )
    return _filter_indexed_buckets(entries.drop("bucket_size"), metrics["n"])


def _build_bucket_entries(
    candidates: DataFrame,
    rule: LineDedupRule,
    hot_bucket_rows: int,
    stages: StagingTables,
) -> DataFrame:
    """Return one row per candidate line and probed bucket, replacing hot buckets with finer ones."""
    entries = (
        candidates.select("*", F.inline("entries"))
        .drop("entries")
        .filter(F.col("n_indexed") < hot_bucket_rows)
    )
    hot_lines = candidates.filter(
        F.array_max("entries.n_indexed") >= hot_bucket_rows
    ).drop("entries")
    if hot_lines.isEmpty():
        return entries
    return entries.unionByName(
        _rebucket_by_rare_segments(hot_lines, rule, stages).join(hot_lines, _LINE_KEY)
    )


def _find_near_duplicates(
    entries: DataFrame, rule: LineDedupRule, tile_rows: int
) -> DataFrame:
    """Return `(doc_id, line_no)` for lines within `rule.max_edits` of an earlier line. Rows may repeat.

    The semi-join stops at a line's first match and emits no pairs. The index and probe sides of a large bucket are
    split into tiles, and each pair of tiles has its own join key.
    """
    n_tiles = {
        "index_tile": tile_count(tile_rows, "n_indexed"),
        "probe_tile": tile_count(_PROBES_PER_INDEXED * tile_rows),
    }

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.withColumn(salt_col, F.pmod(F.hash(*_LINE_KEY), n_tiles[salt_col]))
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), n_tiles[replica_col] - 1))
        )

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"earlier.{name}"), F.col(f"later.{name}")

    def is_equal(name: str) -> Column:
        return F.col(f"earlier.{name}") == F.col(f"later.{name}")

    def is_ordered(name: str) -> Column:
        return F.col(f"earlier.{name}") < F.col(f"later.{name}")

    passes_prefilter = (
        (F.abs(F.col("earlier.length") - F.col("later.length")) <= rule.max_edits)
        & (is_ordered("doc_id") | is_equal("doc_id") & is_ordered("line_no"))
        & may_be_within(*get_column_pair("parities"), rule.max_edits)
    )
    is_duplicate = F.when(
        passes_prefilter,
        bounded_edit_distance(*get_column_pair("line"), rule.max_edits)
        <= rule.max_edits,
    )
    index = assign_tiles(entries.filter("indexed"), "index_tile", "probe_tile").alias(
        "earlier"
    )
    probes = assign_tiles(entries, "probe_tile", "index_tile").alias("later")
    join_condition = (
        is_equal("bucket")
        & is_equal("index_tile")
        & is_equal("probe_tile")
        & is_duplicate
    )
    return probes.join(index, join_condition, "left_semi").select(*_LINE_KEY)


def _rewrite_documents(
    docs: DataFrame, dedup_results: DataFrame, rule: LineDedupRule, with_counts: bool
) -> DataFrame:
    first_line_nos, near_line_nos = (
        F.nvl(name, F.array().cast("array<int>")) for name in ("firsts", "near")
    )

    def deduplicate_lines(lines: Column) -> Column:
        def get_exempt_line_no(line: Column, line_no: Column) -> Column:
            return F.when(
                F.col("row.doc_id").isNull() | ~rule.applies_to(line), line_no
            )

        def drop_near_duplicates(line_nos: Column) -> Column:
            kept_lines = F.transform(
                F.sort_array(F.array_except(line_nos, near_line_nos)),
                lambda i: F.get(lines, i),
            )
            n_exact = F.greatest(F.size(lines) - F.size(line_nos), F.lit(0))
            return F.struct(
                F.array_join(kept_lines, "\n").alias("text"), n_exact.alias("n_exact")
            )

        return let(
            F.array_union(
                first_line_nos, F.array_compact(F.transform(lines, get_exempt_line_no))
            ),
            drop_near_duplicates,
        )

    rewritten = F.col("row").withField("text", F.col("outcome.text"))
    counted = rewritten.withField("n_exact_copies", F.col("outcome.n_exact")).withField(
        "n_near_copies", F.size(near_line_nos)
    )
    return (
        docs.select(F.struct("*").alias("row"))
        .join(dedup_results, F.col("row.doc_id") == F.col("doc_id"), "left")
        .withColumn("outcome", let(F.split("row.text", "\n"), deduplicate_lines))
        .select((counted if with_counts else rewritten).alias("row"))
        .select("row.*")
    )


def remove_repeated_lines(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    hot_bucket_rows: int = HOT_BUCKET_ROWS,
    tile_rows: int = 1024,
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines that equal an earlier line in the corpus or are within `rule.max_edits` of one.

    Lines are ordered by `doc_id` and line number, and the first occurrence is kept. All rows and columns are
    preserved. `with_counts` adds `n_exact_copies` and `n_near_copies`, overwriting any columns with those names.
    `hot_bucket_rows` and `tile_rows` only affect how the work is partitioned.

    Null text stays null, and text with every line removed becomes empty. Lines are compared in full at any length.
    Rows with a null id pass through unchanged and do not affect other rows. Rows that share an id are treated as one
    document and keep the same line numbers. Empty input produces empty output.
    """
    texts = docs.select("doc_id", "text").dropna()
    with StagingTables(docs.sparkSession) as stages:
        distinct_lines, metrics = stages.store_measured(
            _first_occurrences(texts, rule), n_probes=F.sum(F.array_size("probes"))
        )
        candidates = stages.store(
            _find_candidate_lines(texts, distinct_lines, metrics["n_probes"] or 0, rule)
        )
        labeled_lines = distinct_lines.select(
            "doc_id", F.col("line_no").alias("first")
        ).unionByName(
            _find_near_duplicates(
                _build_bucket_entries(candidates, rule, hot_bucket_rows, stages),
                rule,
                tile_rows,
            ),
            allowMissingColumns=True,
        )
        dedup_results = StagingTables(docs.sparkSession).store(
            labeled_lines.groupBy("doc_id").agg(
                F.collect_list("first").alias("firsts"),
                F.collect_set("line_no").alias("near"),
            )
        )
    return _rewrite_documents(docs, dedup_results, rule, with_counts)
