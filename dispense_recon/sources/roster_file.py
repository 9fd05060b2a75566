"""Read and write the manually maintained tenant roster CSV."""

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.sources.csv_format import READ_OPTIONS, WRITE_OPTIONS
from dispense_recon.sources.schemas import TENANTS, to_ddl


def read_roster_file(spark: SparkSession, path: str) -> DataFrame:
    """Read tenants from a CSV file or a directory of CSV files.

    A header mismatch is an error. Unparseable numbers become null and the row is kept, so one
    malformed row never blocks the other tenants.
    """
    reader = spark.read.schema(to_ddl(TENANTS)).options(**READ_OPTIONS)
    return reader.csv(path, mode="PERMISSIVE", enforceSchema=False)


def write_roster_file(tenants_df: DataFrame, path: str) -> None:
    """Export tenants as CSV for editing. The target directory must not already exist."""
    tenants_df.selectExpr(*TENANTS).write.options(**WRITE_OPTIONS).csv(path)
