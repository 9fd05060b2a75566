"""Load the tenant roster from a file."""

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.jobs.quarantine import quarantine_tenants
from dispense_recon.operators.roster import validate_roster
from dispense_recon.sources.roster_file import read_roster_file, write_roster_file
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import new_scratch_path


def load_roster(spark: SparkSession, roster_file: str, output: str) -> DataFrame:
    """Read and validate a roster file, quarantine its rejected rows, and return all rows."""
    tenants = read_roster_file(spark, roster_file)
    quarantine_tenants(tenants, output)
    return validate_roster(tenants)


def roster_load(spark: SparkSession, source: str) -> DataFrame:
    """Round-trip the roster through a file and return it with each tenant's bounds and state."""
    output = new_scratch_path(spark, "roster")
    write_roster_file(SourceTables(spark, source)["tenants"], f"{output}/roster_file")
    return load_roster(spark, f"{output}/roster_file", output)
