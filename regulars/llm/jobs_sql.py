"""DuckDB reference queries for the exactly specified parts of the corpus jobs' results."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# Ground truth: what the approximate search would return at perfect recall.
EXACT_NEIGHBOURS = """
WITH distances AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_distance(q.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS score
    FROM embeddings q JOIN embeddings v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank, vec_id, score
FROM distances QUALIFY rank <= 10"""

# Water-filling: sources reach their cap in order of size / weight. Uncapped sources get the same words per unit of
# weight: the maximum, over all prefixes of capped sources, of the remaining budget divided by the remaining weight.
MIXTURE_TARGETS = f"""
WITH sizes AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size) AS source_size, (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes GROUP BY source),
levels AS (
    SELECT (3 * sum(source_size) OVER later - 2 * sum(source_size) OVER ()) / sum(weight) OVER later AS per_weight
    FROM sources WINDOW later AS (ORDER BY source_size / weight DESC))
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(per_weight) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source"""

QUALITY_COUNTS = rf"""
WITH split AS (
    SELECT doc_id, {_WORDS} AS words, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS run
    FROM placed QUALIFY place >= 5),
twice AS (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeated AS (SELECT doc_id, count(DISTINCT place - back) AS n FROM twice, range(5) AS steps(back) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0) AS word_chars, n_symbols,
       len(lines) - list_unique(lines) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)"""
