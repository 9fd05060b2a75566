"""Build the work list of no-drop issues that are pending cancellation."""

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.days import ALL_DAYS, Days
from dispense_recon.jobs.quarantine import run_with_quarantine
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.sources.schemas import DATABASE_TABLES, TRANSACTION_DETAIL
from dispense_recon.sources.store import TableLayout
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import new_scratch_path

PENDING_TABLE = TableLayout(
    "pending_no_drops",
    {
        "tenant_id": "bigint",
        "report_date": "date",
        **TRANSACTION_DETAIL,
        "pending": "bigint",
    },
    partition_by=("report_date",),
    sort_by=("tenant_id", "trans_number"),
)


def run_pending(
    tables: SourceTables,
    output: str,
    days: Days = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run matching for `days` without building the report, then write and return issues to cancel.

    The job only lists the issues. Staff cancel them, and the source is not modified.
    """
    recon = Reconciliation(tables.checked(*DATABASE_TABLES, "tenants"), rules, days)
    table = PENDING_TABLE.at(tables.spark, output)
    run_with_quarantine(recon, output, lambda: table.replace(recon.no_drops(), days))
    return table.read(days)


def pending_no_drops(spark: SparkSession, source: str) -> DataFrame:
    """Return the issues whose item did not drop and that are pending cancellation."""
    return run_pending(SourceTables(spark, source), new_scratch_path(spark, "pending"))
