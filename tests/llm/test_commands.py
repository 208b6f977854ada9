"""Test running the corpus jobs from the CLI."""

import pytest

from regulars.cli import build_parser, discover_jobs, run
from regulars.llm import jobs
from regulars.sources.schemas import SchemaError
from tests.llm.corpus import documents
from tests.support import collect_rows


def test_cli_passes_options_to_job_and_saves_result(spark, tmp_path, folder):
    documents(spark, [(1, "one two three four"), (2, "five")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    command = ["training_sequences", str(tmp_path), "--window", "4", "--save", folder]
    run(spark, build_parser(discover_jobs(jobs)).parse_args(command))
    assert collect_rows(spark.read.parquet(folder), "n_tokens", "doc_ids") == [
        (3, [2, 1]),
        (4, [1]),
    ]


def test_schema_error_names_missing_column(spark, tmp_path):
    documents(spark, [(1, "one")]).drop("text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(SchemaError, match="documents lacks text"):
        jobs.source_mixture(spark, str(tmp_path))
