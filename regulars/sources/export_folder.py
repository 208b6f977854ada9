"""Read CSV exports as `(file_path, line_no, line)` rows, from raw files or a packed Parquet table."""

import re
import uuid
from functools import cached_property, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.operators.columns import validate_names
from regulars.operators.running import add_running_aggregates, running_sum
from regulars.operators.skew import broadcast_join_if_small
from regulars.sources import export_records as records
from regulars.sources import storage
from regulars.sources.storage import StoredFile
from regulars.sources.tables import read_table, create_small_table

UTF_8 = "UTF-8"
ENCODINGS = (UTF_8, "ISO-8859-1")


class ExportSource(Protocol):
    """Interface to a folder's top-level, non-hidden `.csv` files, optionally filtered by table name."""

    def versions(self, table_name: str | None = None) -> DataFrame:
        """Return `(file_path, version)`, where `version` is a string that changes whenever the file does."""

    def lines(
        self, table_name: str | None = None, files: DataFrame | None = None
    ) -> DataFrame:
        """Return the numbered lines, optionally restricted to the `file_path` values in `files`."""


def open_exports(
    spark: SparkSession, folder: str, encoding: str = UTF_8
) -> ExportSource:
    """Open the folder's packed `export_lines.parquet` if it exists, otherwise its CSV files."""
    if storage.exists(spark, f"{folder}/export_lines.parquet"):
        return PackedExports(read_table(spark, folder, "export_lines"))
    return CsvFolder(spark, folder, encoding)


class PackedExports:
    """Export source backed by a table with one row per line. A file's version is a hash of its lines."""

    def __init__(self, lines: DataFrame):
        self._lines = records.filter_export_lines(lines)

    def versions(self, table_name: str | None = None) -> DataFrame:
        version = F.hex(F.bit_xor(F.xxhash64("line_no", "line")))
        return self.lines(table_name).groupBy("file_path").agg(version.alias("version"))

    def lines(
        self, table_name: str | None = None, files: DataFrame | None = None
    ) -> DataFrame:
        lines = (
            self._lines
            if table_name is None
            else records.filter_table_lines(self._lines, table_name)
        )
        return (
            lines
            if files is None
            else broadcast_join_if_small(
                lines, files.select("file_path"), ["file_path"], "left_semi"
            )
        )


class CsvFolder:
    """Export source backed by raw CSV files, with a cached file listing.

    Versions are derived from file sizes and modification times, without opening the files.
    """

    def __init__(self, spark: SparkSession, folder: str, encoding: str = UTF_8):
        validate_names([encoding], ENCODINGS, "encoding")
        self._spark = spark
        self._folder = folder
        self._encoding = encoding

    @cached_property
    def _listing(self) -> list[StoredFile]:
        return storage.list_files(
            self._spark,
            self._folder,
            lambda name: name.endswith(".csv") and name[0] != ".",
        )

    def _files_of(self, table_name: str | None) -> list[StoredFile]:
        return [
            file
            for file in self._listing
            if table_name is None or f"_{file.name}".endswith(f"_{table_name}.csv")
        ]

    def versions(self, table_name: str | None = None) -> DataFrame:
        rows = [
            (file.name, f"{file.n_bytes}:{file.modified}:{self._encoding}")
            for file in self._files_of(table_name)
        ]
        return create_small_table(self._spark, rows, "file_path string, version string")

    def lines(
        self, table_name: str | None = None, files: DataFrame | None = None
    ) -> DataFrame:
        """Read the selected files as numbered lines.

        Large files are read in parallel: lines are numbered within each block, then offset by the line counts
        of the preceding blocks.
        """
        selected = [file for file in self._files_of(table_name) if file.n_bytes]
        if files is not None:
            requested_names = {name for (name,) in files.select("file_path").collect()}
            selected = [file for file in selected if file.name in requested_names]
        if not selected:
            return create_small_table(
                self._spark, [], "file_path string, line_no long, line string"
            )
        lines = storage.materialize(self._read(selected))
        blocks, metrics = storage.Scratch(self._spark).store_measured(
            lines.groupBy("file_path", "block").agg(
                F.count("*").alias("n"), F.min("row_id").alias("first_id")
            ),
            n_files=F.count_distinct("file_path"),
        )
        if metrics["n_files"] < len(selected):
            raise OSError(
                f"only {metrics['n_files']} of {len(selected)} files in {self._folder} could be read"
            )
        offsets = add_running_aggregates(
            blocks, ["file_path"], ["block"], {"lines_before": running_sum("n")}
        )
        line_no = F.col("lines_before") + F.col("row_id") - F.col("first_id") + 1
        return broadcast_join_if_small(lines, offsets, ["file_path", "block"]).select(
            "file_path", line_no.alias("line_no"), "line"
        )

    def _read(self, files: list[StoredFile]) -> DataFrame:
        dfs = []
        if visible_paths := [
            f"{self._folder}/{file.name}"
            for file in files
            if not file.name.startswith("_")
        ]:
            text_df = self._spark.read.text(
                [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in visible_paths]
            )
            dfs.append(
                self._place(
                    text_df,
                    F.url_decode(
                        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
                    ),
                )
            )
        if hidden := [file for file in files if file.name.startswith("_")]:
            # Spark skips underscore-prefixed files even when given their paths, so alias them in a ViewFs mount table.
            mount_id = uuid.uuid4().hex
            links = {
                f"fs.viewfs.mounttable.{mount_id}.link./{file.name.encode().hex()}": file.uri
                for file in hidden
            }
            reader = self._spark.read.options(
                **links, **{"fs.viewfs.impl.disable.cache": True}
            )
            text_df = reader.text(
                [f"viewfs://{mount_id}/{file.name.encode().hex()}" for file in hidden]
            )
            dfs.append(
                self._place(text_df, F.unhex("_metadata.file_name").cast("string"))
            )
        return reduce(DataFrame.union, dfs)

    def _place(self, text_df: DataFrame, file_path: Column) -> DataFrame:
        # Pass invalid UTF-8 bytes through unchanged so that the parser can reject them.
        line = (
            F.col("value")
            if self._encoding == UTF_8
            else F.decode(F.col("value").cast("binary"), self._encoding)
        )
        return text_df.select(
            file_path.alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row_id"),
            line.alias("line"),
        )
