"""Incremental, file-level ingestion of CSV exports into a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regulars.sources import export_records as records
from regulars.sources.batch_table import BatchTable
from regulars.sources.export_folder import ExportSource
from regulars.sources.storage import materialize, scratch_scope

_VERSION_PARTITION = "version"


class IngestedTable:
    """A table loaded incrementally from CSV exports.

    Accepted rows, quarantined lines and file versions are stored as three partitions and written in one commit.
    Reloading a changed file replaces all of its rows. Rows are retained when their source file is removed.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: StructType):
        self._name, self._schema = name, schema
        storage_schema = records.build_parsed_schema(schema).add(
            _VERSION_PARTITION, "string"
        )
        self.table = BatchTable(
            spark,
            f"{folder}/{name}",
            storage_schema,
            ["file_path"],
            ["outcome"],
            large_keys=True,
        )

    def load(self, exports: ExportSource) -> None:
        """Ingest only the table's new and changed files."""
        with scratch_scope(self.table.spark):
            versions, changed_files = exports.versions(self._name), None
            if self.table.last_batch >= 0:
                ingested_versions = self.table.read().filter(
                    F.col("outcome") == _VERSION_PARTITION
                )
                versions = changed_files = materialize(
                    versions.join(ingested_versions, versions.columns, "left_anti")
                )
                if changed_files.isEmpty():
                    return
            parsed_df = records.parse_table(
                exports.lines(self._name, changed_files), self._schema
            )
            version_markers = versions.withColumn("outcome", F.lit(_VERSION_PARTITION))
            self.table.commit(
                parsed_df.unionByName(version_markers, allowMissingColumns=True)
            )

    def accepted(self) -> DataFrame:
        return records.select_accepted_rows(self.table.read().drop(_VERSION_PARTITION))

    def quarantine(self) -> DataFrame:
        return records.select_rejected_lines(self.table.read())
