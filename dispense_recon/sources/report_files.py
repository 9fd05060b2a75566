"""Read and write the detail reports delivered to tenants: one CSV file per tenant and day.

Each file is named after its report and stored in `<root_dir>/report_date=<day>/tenant_id=<tenant>/`.
Executors write, list and read the files, so driver load does not grow with the file count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.days import ALL_DAYS, Days
from dispense_recon.functions.mail import report_name
from dispense_recon.functions.outcomes import outcome_rank, units
from dispense_recon.sources.csv_format import WRITE_OPTIONS
from dispense_recon.sources.named_files import FILE_METADATA_SCHEMA, FileTree
from dispense_recon.sources.schemas import REPORT, Schema
from dispense_recon.sources.workspace import Folder, materialize

FILE_KEY = ("report_date", "tenant_id")
# The non-key columns of a manifest entry.
MANIFEST_ENTRY: Schema = {
    **FILE_METADATA_SCHEMA,
    "report_rows": "bigint",
    "total_qty": "bigint",
}

_REPORT_PATH_PATTERN = r"^report_date=([^/]+)/tenant_id=(-?[0-9]+)/[^/._][^/]*[.]csv$"

# The column headers that tenants' spreadsheets expect, in order.
HEADERS = {
    "trans_number": "transnumber",
    "crib": "crib",
    "bin": "bin",
    "item": "item",
    "employee_id": "employee",
    "trans_ts": "Transdate",
    "quantity": "quantity",
    "trans_type": "TypeDescription",
    "cost_center": "Centro de Custo",
    "job_role": "Função",
    "bin_qty": "Binquantity",
    "outcome": "resultado",
}


def rename_to_csv_headers(
    report_df: DataFrame, key_cols: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Select the key columns and the detail columns, renaming the latter to their CSV headers."""
    aliased_cols = (f"{column} AS `{header}`" for column, header in HEADERS.items())
    return report_df.selectExpr(*key_cols, *aliased_cols)


def file_name() -> Column:
    """Build the CSV file name from a row's `report_date`."""
    return F.concat(report_name(F.col("report_date")), F.lit(".csv"))


def write_report_files(
    report_df: DataFrame, file_keys_df: DataFrame, root_dir: str
) -> DataFrame:
    """Write one file per row of `file_keys_df`, overwriting any existing file.

    The columns of `file_keys_df` form the file key. Each file contains the header followed by its
    rows from `report_df`, if any, grouped by outcome. Returns the key and `MANIFEST_ENTRY` columns
    for each file. Row and unit totals are computed by reading the files back, so they can be
    reconciled against the totals in the email.
    """
    key_cols = file_keys_df.columns
    sort_cols = ("block", "trans_ts", "trans_number")
    csv_line = F.to_csv(F.struct(*HEADERS), WRITE_OPTIONS).alias("line")
    lines_df = report_df.withColumn("block", outcome_rank()).select(
        *key_cols, *sort_cols, csv_line
    )
    headers_df = file_keys_df.withColumn("line", F.lit(",".join(HEADERS.values())))
    path_segments = (
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in key_cols
    )
    written_df = FileTree.at(report_df.sparkSession, root_dir).write(
        lines_df.unionByName(headers_df, allowMissingColumns=True),
        key_cols,
        sort_cols,
        path=F.concat_ws("/", *path_segments, file_name()),
    )
    grouped_by_file = read_manifest_files(written_df, root_dir, key_cols).groupBy(
        *key_cols
    )
    totals_df = grouped_by_file.agg(
        F.count("*").alias("report_rows"), F.sum(units()).alias("total_qty")
    )
    return written_df.join(totals_df, key_cols, "left").fillna(
        0, ["report_rows", "total_qty"]
    )


def replace_report_files(report_df: DataFrame, root_dir: str, days: Days) -> DataFrame:
    """Write a file for each tenant and day that has rows, and remove stale files for `days`.

    Returns the manifest from `write_report_files`. `report_df` is read twice, so it should be
    materialized.
    """
    spark = report_df.sparkSession
    is_rerun = bool(_list_date_partitions(spark, root_dir, days))
    manifest_df = write_report_files(
        report_df, report_df.select(*FILE_KEY).distinct(), root_dir
    )
    if is_rerun:
        # List the directories, since an interrupted run may have left files not in any manifest.
        existing_df = list_report_files(spark, root_dir, days).select(*FILE_KEY)
        stale_df = materialize(
            existing_df.subtract(manifest_df.select(*FILE_KEY)), "emptied-files"
        )
        if not stale_df.isEmpty():
            FileTree.at(spark, root_dir).empty_partitions(stale_df)
    return manifest_df


def list_report_files(
    spark: SparkSession, root_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """List the `report_date`, `tenant_id` and `file_path` of each report file for `days`."""
    files_df = FileTree.at(spark, root_dir).files_in(
        spark, _list_date_partitions(spark, root_dir, days)
    )
    key_exprs = (
        F.regexp_extract("file_path", _REPORT_PATH_PATTERN, group_index)
        .try_cast(REPORT[name])
        .alias(name)
        for group_index, name in enumerate(FILE_KEY, 1)
    )
    return files_df.select(*key_exprs, "file_path").dropna()


def read_manifest_files(
    manifest_df: DataFrame, root_dir: str, key_cols: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Read report rows from the files listed in a manifest, adding a per-file `line_number`."""
    schema = {header: REPORT[column] for column, header in HEADERS.items()}
    records_df = FileTree.at(manifest_df.sparkSession, root_dir).read_csv(
        manifest_df, key_cols, schema
    )
    return records_df.toDF(*key_cols, "line_number", *HEADERS)


def read_report_files(
    spark: SparkSession, root_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Read report rows like `read_manifest_files`, from a directory that has no manifest."""
    return read_manifest_files(list_report_files(spark, root_dir, days), root_dir)


def _list_date_partitions(spark: SparkSession, root_dir: str, days: Days) -> list[str]:
    prefix = f"{FILE_KEY[0]}="
    partition_dirs = (
        name for name in Folder(spark, root_dir).names() if name.startswith(prefix)
    )
    return [
        name
        for name in partition_dirs
        if date.fromisoformat(name.removeprefix(prefix)) in days
    ]
