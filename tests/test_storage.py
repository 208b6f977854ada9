"""Tests for atomic output writes and atomic batch commits to stored tables."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from regulars.incremental.ledger import Ledger
from regulars.sources import batch_table, storage
from regulars.sources.batch_table import BUCKET_BYTES_SETTING, BatchTable
from regulars.sources.tables import create_small_table
from tests.support import interrupt, collect_rows

PAIR_SCHEMA = "id long, value string"


def create_pairs(spark, *rows: tuple):
    return create_small_table(spark, rows, PAIR_SCHEMA).coalesce(1)


def create_failing_table(spark):
    return spark.range(8).withColumn(
        "value", F.when(F.col("id") == 7, F.raise_error("lost")).otherwise("x")
    )


def test_existing_output_is_not_overwritten_or_recomputed(spark, folder):
    storage.publish(create_pairs(spark, (1, "first")), folder)
    with pytest.raises(FileExistsError):
        storage.publish(create_pairs(spark, (2, "second")), folder)
    assert collect_rows(storage.publish_if_absent(spark, folder, interrupt)) == [
        (1, "first")
    ]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(Exception, match="lost"):
        storage.publish(create_failing_table(spark), str(tmp_path / "table"))
    assert os.listdir(tmp_path) == []


def test_resuming_run_requires_matching_settings(spark, folder):
    storage.register_run_settings(spark, folder, {"seed": 1, "features": ("a", "b")})
    storage.register_run_settings(spark, folder, {"seed": 1, "features": ("a", "b")})
    with pytest.raises(ValueError, match="another seed"):
        storage.register_run_settings(
            spark, folder, {"seed": 2, "features": ("a", "b")}
        )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        storage.shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(mock_cluster_session({}))


def test_scratch_cleans_up_only_its_own_tables(spark):
    outer_df = storage.materialize(create_pairs(spark, (1, "kept")))
    with storage.Scratch(spark) as scratch:
        (scratch_file,) = scratch.store(outer_df).inputFiles()
    assert not storage.exists(spark, scratch_file)
    assert collect_rows(outer_df) == [(1, "kept")]


def test_commit_upserts_and_deletes_by_key(spark, folder):
    table = BatchTable(spark, folder, PAIR_SCHEMA, key=["id"])
    assert collect_rows(table.read()) == []
    table.commit(create_pairs(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    snapshot_df = table.read()
    table.commit(
        create_pairs(spark, (1, "e"), (4, "f")),
        remove=create_pairs(spark, (1, None), (2, None)),
    )
    assert collect_rows(table.read()) == [(1, "e"), (3, "d"), (4, "f")]
    assert collect_rows(table.lookup(spark.range(4))) == [(1, "e"), (3, "d")]
    assert collect_rows(table.written_after(0)) == [(1, "e"), (4, "f")]
    assert len(collect_rows(snapshot_df)) == 4


def test_commit_is_atomic_and_idempotent(spark, folder):
    table = BatchTable(spark, folder, PAIR_SCHEMA)
    table.commit(create_pairs(spark, (1, "a")), batch=0)
    with pytest.raises(Exception, match="lost"):
        table.commit(create_failing_table(spark), batch=1)
    assert table.last_batch == 0
    for _ in range(2):
        table.commit(create_pairs(spark, (2, "b")), batch=1)
    assert collect_rows(table.read()) == [(1, "a"), (2, "b")]


def test_read_ignores_folders_without_success_marker(spark, folder):
    no_marker_writer = create_pairs(spark, (9, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{folder}/00000000-00000000-dead")
    table = BatchTable(spark, folder, PAIR_SCHEMA)
    table.commit(create_pairs(spark, (1, "whole")), batch=0)
    assert collect_rows(table.read()) == [(1, "whole")]
    assert [Path(path).name for path in table.obsolete_folders()] == [
        "00000000-00000000-dead"
    ]


@pytest.mark.parametrize("base_rows", [2, 50_000])
def test_compaction_limits_folder_count_and_preserves_rows(spark, folder, base_rows):
    table = BatchTable(spark, folder, PAIR_SCHEMA, key=["id"], max_folders=3)
    table.commit(spark.range(base_rows).withColumn("value", F.lit("base")).coalesce(1))
    (base_file,) = table.read().inputFiles()
    expected = dict.fromkeys(range(base_rows), "base")
    for batch_id in range(1, 8):
        table.commit(
            create_pairs(spark, (batch_id % 3 + 1, str(batch_id))),
            remove=create_pairs(spark, (batch_id - 1, None)),
        )
        expected.pop(batch_id - 1, None)
        expected[batch_id % 3 + 1] = str(batch_id)
    assert collect_rows(table.read()) == sorted(expected.items())
    assert collect_rows(table.written_after(6)) == [(2, "7")]
    assert len(table.read().inputFiles()) <= 3
    assert (base_file in table.read().inputFiles()) == (base_rows > 2)


def test_lookup_prunes_files_by_key(spark, folder):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, "20000")
    table = BatchTable(session, folder, PAIR_SCHEMA, key=["id"])
    table.commit(session.range(100_000).withColumn("value", F.col("id").cast("string")))
    table.commit(
        create_pairs(session, (7, "new")), remove=create_pairs(session, (50_000, None))
    )
    matched_df = table.lookup(
        create_small_table(session, zip([7, 50_000, 99_999, -1]), "id int")
    )
    assert collect_rows(matched_df) == [(7, "new"), (99_999, "99999")]
    assert len(matched_df.inputFiles()) <= 6 and len(table.read().inputFiles()) > 32
    assert table.read().count() == 99_999 and table.lookup(session.range(0)).isEmpty()


def test_read_skips_listing_compacted_batch_groups(spark, folder, monkeypatch):
    monkeypatch.setattr(batch_table, "_SHELF_BATCHES", 2)
    table = BatchTable(spark, folder, PAIR_SCHEMA, max_folders=2)
    for batch_id in range(12):
        table.commit(create_pairs(spark, (batch_id, "x")))
    listed_paths = []
    original_list_names = storage.list_names
    monkeypatch.setattr(
        storage,
        "list_names",
        lambda spark, path: listed_paths.append(path)
        or original_list_names(spark, path),
    )
    assert (
        collect_rows(table.read(), "id") == list(zip(range(12)))
        and len(listed_paths) <= 3
    )
    assert len(table.obsolete_folders()) >= 12


def test_scratch_scope_cleans_up_tables_materialized_in_scope(spark):
    outer_df = storage.materialize(create_pairs(spark, (1, "kept")))
    with storage.scratch_scope(spark):
        (scratch_file,) = storage.materialize(outer_df).inputFiles()
    assert not storage.exists(spark, scratch_file)
    assert (
        collect_rows(outer_df)
        == collect_rows(storage.materialize(outer_df))
        == [(1, "kept")]
    )


def test_ledger_deduplicates_within_and_across_batches(spark, folder):
    ledger = Ledger(spark, folder, PAIR_SCHEMA)
    ledger.add(create_pairs(spark, (-5, "a"), (-5, "a"), (10**12, "b")))
    ledger.add(create_pairs(spark))
    batch_id = ledger.add(create_pairs(spark, (-5, "a"), (-4, "a"), (10**12, "b")))
    assert collect_rows(ledger.written_after(batch_id - 1)) == [(-4, "a")]
    assert len(collect_rows(ledger.read())) == 3
