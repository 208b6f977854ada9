"""Jobs that ingest a folder of raw CSV exports.

`data_dir` contains either the CSV files, in the given `encoding`, or their raw lines in `export_lines.parquet`.
"""

from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from regulars.operators.rule import AdoptionRule
from regulars.plans._shared import publish_cohort_tables
from regulars.sources.export_catalog import DECLARED_SCHEMAS, ExportCatalog
from regulars.sources.export_folder import UTF_8, open_exports
from regulars.sources.export_records import (
    select_accepted_rows,
    deduplicate_by_key,
    build_parsed_schema,
    select_rejected_lines,
)
from regulars.sources.ingested_table import IngestedTable
from regulars.sources.storage import (
    register_run_settings,
    compute_content_fingerprint,
    resolve_output_folder,
    publish,
    publish_if_absent,
    releases_scratch,
)


def export_catalog(
    spark: SparkSession, data_dir: str, *, encoding: str = UTF_8
) -> DataFrame:
    """List the folder's CSV files with their `ExportCatalog` table names."""
    return ExportCatalog.open(spark, data_dir, encoding).files()


def export_column_types(
    spark: SparkSession, data_dir: str, *, encoding: str = UTF_8
) -> DataFrame:
    """Infer the column types of every CSV file, to read files with no declared schema and detect malformed columns."""
    return ExportCatalog.open(spark, data_dir, encoding).column_types()


def inferred_export_table(
    spark: SparkSession, data_dir: str, *, name: str = "users", encoding: str = UTF_8
) -> DataFrame:
    """Read all columns of an exported table, using schema inference instead of a declared schema."""
    return ExportCatalog(open_exports(spark, data_dir, encoding), schemas={}).require(
        name
    )[name]


@releases_scratch
def export_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    encoding: str = UTF_8,
) -> DataFrame:
    """Write every rejected account or session line with its rejection reason, so it can be repaired."""
    catalog = ExportCatalog.open(spark, data_dir, encoding)
    rejected = select_rejected_lines(catalog.parse("users")).unionByName(
        select_rejected_lines(catalog.parse("engagement"))
    )
    return publish(rejected, f"{resolve_output_folder(spark, output)}/quarantine")


def _ingest(
    spark: SparkSession, data_dir: str, output: str | None, name: str, encoding: str
) -> DataFrame:
    table = IngestedTable(
        spark, resolve_output_folder(spark, output), name, DECLARED_SCHEMAS[name]
    )
    table.load(open_exports(spark, data_dir, encoding))
    return table.accepted()


def ingest_users_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    encoding: str = UTF_8,
) -> DataFrame:
    """Load new and changed account exports into a typed table, and quarantine invalid lines."""
    return _ingest(spark, data_dir, output, "users", encoding)


def ingest_engagement_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    encoding: str = UTF_8,
) -> DataFrame:
    """Load new and changed session exports into a typed table, and quarantine invalid lines."""
    return _ingest(spark, data_dir, output, "engagement", encoding)


def _parse_history(
    spark: SparkSession, data_dir: str, folder: str, encoding: str, **settings
) -> tuple[DataFrame, DataFrame]:
    """Parse the exports into `<table>_lines` and return the accepted accounts and sessions.

    Invalid lines are quarantined in the `outcome=rejected` partition. Fails if `folder` was initialized with
    different settings, or if the exports have changed since.
    """
    catalog = ExportCatalog.open(spark, data_dir, encoding).require(*DECLARED_SCHEMAS)
    versions = reduce(DataFrame.union, map(catalog.exports.versions, DECLARED_SCHEMAS))
    register_run_settings(
        spark,
        folder,
        {
            "input": compute_content_fingerprint(versions),
            "encoding": encoding,
            **settings,
        },
    )

    def load_accepted_rows(name: str) -> DataFrame:
        path = f"{folder}/{name}_lines"
        schema = build_parsed_schema(DECLARED_SCHEMAS[name])
        return select_accepted_rows(
            publish_if_absent(
                spark,
                path,
                lambda: catalog.parse(name),
                schema,
                partition_by=["outcome"],
            )
        )

    return deduplicate_by_key(
        load_accepted_rows("users"), "user_id"
    ), load_accepted_rows("engagement").drop("file_path", "line_no")


@releases_scratch
def export_to_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    encoding: str = UTF_8,
) -> DataFrame:
    """Convert CSV exports into the Parquet data folder that other jobs read, and return the accounts."""
    folder = resolve_output_folder(spark, output)
    users, sessions = _parse_history(spark, data_dir, folder, encoding)
    publish_if_absent(spark, f"{folder}/engagement.parquet", lambda: sessions)
    return publish_if_absent(spark, f"{folder}/users.parquet", lambda: users)


@releases_scratch
def export_to_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rule: AdoptionRule = AdoptionRule(),
    encoding: str = UTF_8,
) -> DataFrame:
    """Build and write the features, cohorts and profile tables from CSV exports, and return the cohorts.

    Each table is written atomically, and a rerun on the same folder builds only the missing ones.
    """
    folder = resolve_output_folder(spark, output)
    return publish_cohort_tables(
        *_parse_history(spark, data_dir, folder, encoding, **asdict(rule)), rule, folder
    )
