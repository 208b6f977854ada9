"""Tests for ingesting directories of CSV files from disk."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from regulars.operators.rule import AdoptionRule
from regulars.plans import _shared, cohorts, exports
from regulars.plans.exports_sql import (
    EXPORT_QUARANTINE,
    EXPORT_TO_SEGMENTS,
    INGEST_USERS_CSV,
)
from regulars.sources import storage
from regulars.sources.export_catalog import ExportCatalog
from regulars.sources.export_folder import CsvFolder
from regulars.sources.ingested_table import IngestedTable
from regulars.sources.schemas import ENGAGEMENT_SCHEMA, USERS_SCHEMA
from tests.awkward_tables import generate_export_files, export_lines
from tests.support import (
    SimulatedInterruption,
    assert_same_rows,
    collect_as_dict,
    get_file_mtimes,
    interrupt,
    collect_rows,
    run_sql,
    write_tables,
)

FILES = generate_export_files(random.Random(1))


def write_files(
    directory: Path, files: dict[str, list[str]], line_ending: str = "\n"
) -> str:
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(directory)


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("csv") / "raw exports", FILES, "\r\n")


@pytest.fixture(scope="module")
def catalog(spark, csv_dir) -> ExportCatalog:
    return ExportCatalog.open(spark, csv_dir)


def test_line_numbers_are_continuous_across_file_splits(spark, csv_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    expected_files = {
        name: FILES[name]
        for name in FILES
        if name.endswith(".csv") and name[0] != "." and "/" not in name
    }
    assert_same_rows(CsvFolder(session, csv_dir).lines(), export_lines(expected_files))


def test_catalog_keys_tables_by_filename_suffix(catalog):
    assert list(catalog) == ["", "Users", "engagement", "orgs", "users"]
    assert "daily_engagement" not in catalog
    names = collect_as_dict(
        catalog["users"].filter("file_path = 'a_users.csv'"), "user_id", "name"
    )
    assert names == {
        300: 'Last, "First"',
        301: None,
        302: 'long "text", ' * 3000,
        303: " padded ",
    }
    with pytest.raises(KeyError):
        catalog["invoices"]


def test_undeclared_table_schema_is_inferred_from_all_files(catalog):
    orgs_df = catalog["orgs"].drop("file_path", "line_no")
    assert dict(orgs_df.dtypes) == {
        "id": "bigint",
        "price": "double",
        "seats": "double",
        "title": "string",
        "big": "double",
        "founded": "string",
        "remark": "string",
    }
    rows = collect_rows(orgs_df, "id", "price", "seats", "title")
    assert rows == [(1, 2.5, 3, None), (2, 4, None, None), (3, None, 1.5, "x")]


def test_schema_inference_retains_rows_with_bad_values(spark, awkward_dir):
    inferred_df = exports.inferred_export_table(spark, awkward_dir)
    expected_sql = f"""SELECT file_path, line_no FROM ({INGEST_USERS_CSV}) UNION ALL SELECT file_path, line_no
                  FROM ({EXPORT_QUARANTINE}) WHERE table_name = 'users' AND reason = 'bad_value'"""
    assert_same_rows(
        inferred_df.select("file_path", "line_no"),
        run_sql(awkward_dir, expected_sql)[1],
    )
    assert {("plan", "string"), ("last_session_creation_time", "bigint")} <= set(
        inferred_df.dtypes
    )


def test_schema_inference_handles_arbitrary_column_names(spark, tmp_path):
    files = {"a_odd.csv": [",line,Line,reason,a.b,", "1,x,y,z,2.5,w"]}
    data_dir = write_tables(tmp_path, export_lines=export_lines(files))
    inferred_df = exports.inferred_export_table(spark, data_dir, name="odd")
    assert inferred_df.columns == [
        "file_path",
        "line_no",
        "_",
        "line_",
        "Line__",
        "reason_",
        "a.b",
        "__",
    ]
    assert collect_rows(inferred_df) == [("a_odd.csv", 2, 1, "x", "y", "z", 2.5, "w")]


def test_quarantine_records_reason_for_each_malformed_line(spark, csv_dir, folder):
    exports.export_quarantine(spark, csv_dir, folder)
    quarantine_df = spark.read.parquet(f"{folder}/quarantine").filter(
        "file_path = 'a_users.csv'"
    )
    expected = {7: "layout", 8: "missing_key", 9: "missing_key"}
    expected |= dict.fromkeys(range(10, 15), "layout") | dict.fromkeys(
        range(15, 26), "bad_value"
    )
    assert collect_as_dict(quarantine_df, "line_no", "reason") == expected


def test_rerun_adds_only_new_lines(spark, tmp_path, folder):
    lines = [
        "ts,user_id,visited",
        "2024-01-01 00:00:00,1,1",
        "bad",
        "2024-01-01 00:00:00,1,1",
    ]
    data_dir = write_files(tmp_path / "in", {"a_engagement.csv": lines[:3]})
    for _ in range(2):
        assert exports.ingest_engagement_csv(spark, data_dir, folder).count() == 1
    write_files(
        tmp_path / "in", {"a_engagement.csv": lines, "b_engagement.csv": lines[:2]}
    )
    ingested_rows = collect_rows(
        exports.ingest_engagement_csv(spark, data_dir, folder), "file_path", "line_no"
    )
    assert ingested_rows == [
        ("a_engagement.csv", 2),
        ("a_engagement.csv", 4),
        ("b_engagement.csv", 2),
    ]
    quarantine_df = IngestedTable(
        spark, folder, "engagement", ENGAGEMENT_SCHEMA
    ).quarantine()
    assert collect_rows(quarantine_df, "file_path", "line_no", "reason", "line") == [
        ("a_engagement.csv", 3, "layout", "bad")
    ]


def test_ingests_filenames_with_special_characters(spark, tmp_path):
    names = [
        "_users.csv",
        "_eu_users.csv",
        "_ö 5%+[x]_users.csv",
        "b_users.csv",
        "c{1,2}*?[x]_users.csv",
    ]
    files = {name: ["id", str(user_id)] for user_id, name in enumerate(names)}
    files |= {"empty_users.csv": [], "folder_users.csv/a_users.csv": ["id", "9"]}
    data_dir = write_files(tmp_path / "in", files)
    ingested_df = exports.ingest_users_csv(spark, data_dir)
    assert collect_rows(ingested_df, "user_id", "file_path") == list(enumerate(names))


def test_rerun_reads_only_changed_files_and_clears_fixed_lines_from_quarantine(
    spark, tmp_path, folder, monkeypatch
):
    def ingest() -> list[tuple]:
        files_read.clear()
        return collect_rows(
            exports.ingest_users_csv(spark, str(tmp_path / "in"), folder),
            "user_id",
            "org_id",
        )

    def spy_read_text(reader: DataFrameReader, paths: list[str]):
        files_read.extend(map(os.path.basename, paths))
        return read_text(reader, paths)

    files_read = []
    read_text = DataFrameReader.text
    users_table = IngestedTable(spark, folder, "users", USERS_SCHEMA)
    monkeypatch.setattr(DataFrameReader, "text", spy_read_text)
    files = {
        "a_users.csv": ["id,org_id", "1,x", "2,5"],
        "b_users.csv": ["id", "3"],
        "a_engagement.csv": ["ts"],
    }
    write_files(tmp_path / "in", files)
    assert ingest() == [(2, 5), (3, None)] and sorted(files_read) == [
        "a_users.csv",
        "b_users.csv",
    ]
    assert collect_rows(users_table.quarantine(), "line") == [("1,x",)]

    mtimes_before = get_file_mtimes(folder)
    assert (
        ingest() == [(2, 5), (3, None)]
        and files_read == []
        and get_file_mtimes(folder) == mtimes_before
    )

    for last_user_id in (8, 9):
        write_files(
            tmp_path / "in", {"a_users.csv": ["id,org_id", "1,7", f"{last_user_id},6"]}
        )
        assert ingest() == [(1, 7), (3, None), (last_user_id, 6)] and files_read == [
            "a_users.csv"
        ]
    assert users_table.quarantine().isEmpty()


def test_changed_line_in_export_lines_table_replaces_existing_row(
    spark, tmp_path, folder
):
    for user_id in (1, 2):
        data_dir = write_tables(
            tmp_path / str(user_id),
            export_lines=export_lines({"users.csv": ["id", str(user_id)]}),
        )
        assert collect_rows(
            exports.ingest_users_csv(spark, data_dir, folder), "user_id"
        ) == [(user_id,)]


def test_non_utf8_lines_are_quarantined_unless_encoding_is_specified(spark, tmp_path):
    (tmp_path / "users.csv").write_bytes("id,name\n1,Jörg\n2,Kim\n".encode("latin-1"))
    assert collect_rows(
        exports.export_quarantine(spark, str(tmp_path)), "reason", "line"
    ) == [("encoding", "1,J\ufffdrg")]
    decoded_df = exports.ingest_users_csv(spark, str(tmp_path), encoding="ISO-8859-1")
    assert collect_rows(decoded_df, "name") == [("Jörg",), ("Kim",)]


@pytest.mark.parametrize(
    "job",
    [exports.export_to_tables, exports.export_to_segments, exports.ingest_users_csv],
)
def test_job_cleans_up_temp_files_and_never_returns_stale_results(
    spark, tmp_path, folder, monkeypatch, job
):
    monkeypatch.setattr(
        storage, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    session_lines = ["ts,user_id,visited", "2024-01-01 00:00:00,1,1"]
    data_dir = write_files(
        tmp_path / "in", {"users.csv": ["id", "1"], "engagement.csv": session_lines}
    )
    assert collect_rows(job(spark, data_dir, folder), "user_id") == [(1,)]
    assert get_file_mtimes(str(tmp_path / "shared")) == {}
    write_files(tmp_path / "in", {"new_users.csv": ["id", "2"]})
    if job is exports.ingest_users_csv:
        assert job(spark, data_dir, folder).count() == 2
    else:
        with pytest.raises(ValueError, match="another input"):
            job(spark, data_dir, folder)


def test_missing_table_fails_before_writing_output(spark, tmp_path, folder):
    data_dir = write_files(tmp_path / "in", {"a_users.csv": ["id", "1"]})
    with pytest.raises(FileNotFoundError, match=r"\*_engagement.csv"):
        exports.export_to_segments(spark, data_dir, folder)
    assert not os.path.exists(f"{folder}/users_lines")


def test_interrupted_run_resumes_without_rewriting_completed_outputs(
    spark, csv_dir, tmp_path, folder, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(_shared, "segment_profile", interrupt)
        exports.export_to_segments(spark, csv_dir, folder)
    mtimes_before = get_file_mtimes(folder)
    assert os.path.exists(f"{folder}/cohorts") and not os.path.exists(
        f"{folder}/profile"
    )

    segmented_df = exports.export_to_segments(spark, csv_dir, folder)
    assert mtimes_before.items() <= get_file_mtimes(folder).items()
    assert spark.read.parquet(f"{folder}/profile").count() == 24
    parquet_dir = write_tables(tmp_path / "packed", export_lines=export_lines(FILES))
    assert_same_rows(segmented_df, run_sql(parquet_dir, EXPORT_TO_SEGMENTS)[1])
    with pytest.raises(ValueError, match="another max_days"):
        exports.export_to_segments(
            spark, csv_dir, folder, rule=AdoptionRule(max_days=3)
        )


def test_converted_exports_are_valid_job_input(spark, small_dir, folder):
    exports.export_to_tables(spark, small_dir, folder)
    assert_same_rows(
        cohorts.segmented_users(spark, folder),
        run_sql(small_dir, EXPORT_TO_SEGMENTS)[1],
    )
