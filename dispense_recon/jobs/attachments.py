"""Write the report attachment for each email in a run, plus the manifest read by the mailer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.jobs.run_tables import RUN_ATTACHMENTS, RUN_DETAILS, RUN_OUTBOX
from dispense_recon.sources.named_files import FileTree
from dispense_recon.sources.report_files import FILE_KEY, file_name, write_report_files

ATTACHMENTS_DIR = "runs/files"

_KEY = ["run_id", *FILE_KEY]


def write_report_attachments(
    spark: SparkSession, output_dir: str, run_ids: list[int]
) -> None:
    """Write a named CSV file for each outbox email of the given runs and record it in the manifest.

    Tenants with no activity get a header-only file. Each run and tenant has a unique path, and the
    task that writes a file also commits it to that path. The manifest is written last, so it never
    references an incomplete file.
    """
    emails_df = (
        RUN_OUTBOX.at(spark, output_dir)
        .read(run_ids)
        .select(*_KEY, "to_header", "subject")
    )
    details_df = RUN_DETAILS.at(spark, output_dir).read(run_ids)
    files_df = write_report_files(
        details_df, emails_df.select(*_KEY), f"{output_dir}/{ATTACHMENTS_DIR}"
    )
    path_cols = {
        "file_name": file_name(),
        "file_path": F.concat(F.lit(f"{ATTACHMENTS_DIR}/"), "file_path"),
    }
    RUN_ATTACHMENTS.at(spark, output_dir).replace(
        emails_df.join(files_df, _KEY).withColumns(path_cols), run_ids
    )


def find_corrupt_attachments(
    spark: SparkSession, output_dir: str, run_ids: list[int]
) -> DataFrame:
    """Return the runs' manifest rows whose file is missing or modified and must not be sent."""
    return FileTree.at(spark, output_dir).damaged(
        RUN_ATTACHMENTS.at(spark, output_dir).read(run_ids)
    )
