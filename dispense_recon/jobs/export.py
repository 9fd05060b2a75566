"""Export the detail reports as CSV files, with a manifest partitioned by day."""

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.days import ALL_DAYS, Days
from dispense_recon.jobs.report import run_report
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.sources.named_files import FileTree
from dispense_recon.sources.report_files import (
    MANIFEST_ENTRY,
    read_manifest_files,
    replace_report_files,
)
from dispense_recon.sources.store import TableLayout
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import new_scratch_path

EXPORT_DIR = "report_files"

# A day is recorded only after all its files are complete. Paths are relative to EXPORT_DIR.
EXPORT_MANIFEST = TableLayout(
    "report_manifest",
    {"tenant_id": "bigint", "report_date": "date", **MANIFEST_ENTRY},
    partition_by=("report_date",),
    sort_by=("tenant_id",),
)


def run_export(
    tables: SourceTables,
    output_dir: str,
    days: Days = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> str:
    """Refresh the report table for `days` and write one CSV file per tenant and day.

    Returns the export directory. A rerun overwrites the files and manifest partitions for `days`
    and deletes stale files where a tenant no longer has rows for a day. Other days are not scanned.
    """
    export_dir = f"{output_dir}/{EXPORT_DIR}"
    manifest_df = replace_report_files(
        run_report(tables, output_dir, days, rules), export_dir, days
    )
    EXPORT_MANIFEST.at(tables.spark, output_dir).replace(manifest_df, days)
    return export_dir


def read_export(
    spark: SparkSession,
    output_dir: str,
    days: Days = ALL_DAYS,
    tenant_id: int | None = None,
) -> DataFrame:
    """Read the lines of the files listed in the manifest for `days`, optionally for one tenant."""
    manifest_df = EXPORT_MANIFEST.at(spark, output_dir).read(days)
    if tenant_id is not None:
        manifest_df = manifest_df.where(manifest_df["tenant_id"] == tenant_id)
    return read_manifest_files(
        manifest_df, f"{output_dir}/{EXPORT_DIR}", ("tenant_id", "report_date")
    )


def find_corrupt_exports(
    spark: SparkSession, output_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Return the manifest rows for `days` whose file is missing or was modified after export."""
    manifest_df = EXPORT_MANIFEST.at(spark, output_dir).read(days)
    return FileTree.at(spark, f"{output_dir}/{EXPORT_DIR}").damaged(manifest_df)


def report_file_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the tenant report files and read them back line by line."""
    output_dir = new_scratch_path(spark, "export")
    run_export(SourceTables(spark, source_dir), output_dir)
    return read_export(spark, output_dir)
