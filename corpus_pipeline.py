"""Convert raw documents into packed training sequences, writing each stage's output as Parquet.

spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm import language, lines, mixing, packing, simhash, tokens
from regulars.llm.tables import read_corpus_table
from regulars.session import build_session
from regulars.sources.storage import (
    register_run_settings,
    compute_file_fingerprint,
    resolve_output_folder,
    publish_if_absent,
    scratch_scope,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the corpus and drop documents whose language it cannot identify.

    Texts that are null, empty or contain no letters are dropped. Other rows are classified on their full text only,
    even if they are duplicates or have nulls in other columns. If no row has a language label, they are all kept.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and recompute `n_chars`.

    All rows are kept, even if their text becomes empty, and null texts stay null. Rows with a null id keep their
    text, and rows that share an id have the same lines removed.
    """
    cleaned = lines.remove_repeated_lines(docs, with_counts=False)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).to(
        docs.schema.toNullable()
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster.

    Null, empty and blank texts form one cluster. Rows with a null id are dropped, and rows are deduplicated by id.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count.

    A null source is treated as a separate source, and a null text counts as zero words. Within a source, rows that
    share an id (including null) are sampled the same number of times.
    """
    return mixing.plan_mixture(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every sampled document copy and assign each chunk of token ids a position in a sequence.

    Every row is packed, even with a null or duplicate id. A null or empty text yields only the EOS token, and a long
    text is split into full sequences plus a remainder. Other columns are dropped.
    """
    return packing.build_packing_manifest(
        tokens.tokenize_into_pieces(docs), with_ids=True
    )


# Every stage reads full texts and returns empty output for empty input. All but the last preserve extra columns.
STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    An interrupted run resumes after its last completed stage, unless the input has changed.

    The first stage drops null and empty texts. The third drops rows with a null id and deduplicates by id.
    Extra columns are preserved until the packing stage. Empty input produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = resolve_output_folder(spark, output)
    register_run_settings(
        spark,
        output_dir,
        {"input": compute_file_fingerprint(spark, f"{sf_dir}/documents.parquet")},
    )
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = publish_if_absent(
                spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
            )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, mix and pack a corpus for training."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the output of each stage")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.data_dir, args.output)


if __name__ == "__main__":
    main()
