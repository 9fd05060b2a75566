"""Build the report table: the labelled transactions of all active tenants, partitioned by day."""

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.days import ALL_DAYS, Days
from dispense_recon.jobs.ledger import LedgerReconciliation, run_ledger
from dispense_recon.jobs.quarantine import run_with_quarantine
from dispense_recon.jobs.versions import load_versions, with_stored_versions
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.sources.schemas import DATABASE_TABLES, REPORT
from dispense_recon.sources.store import TableLayout
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import new_scratch_path

# Date filters use partition pruning, and tenant filters use the statistics of the sorted files.
# Partitioning by tenant would leave most partitions with only a few dozen rows.
REPORT_TABLE = TableLayout(
    "report",
    REPORT,
    partition_by=("report_date",),
    sort_by=("tenant_id", "trans_number"),
    keep_together="tenant_id DIV 1024",
)


def run_report(
    tables: SourceTables,
    output: str,
    days: Days = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile `days`, write the report, and return the stored rows.

    A rerun overwrites only the partitions for `days`, including those that no longer have rows.
    Invalid roster rows and malformed alarms are quarantined.
    """
    return _write_report(
        Reconciliation(tables.checked(*DATABASE_TABLES, "tenants"), rules, days), output
    )


def run_report_from_ledger(
    tables: SourceTables,
    output: str,
    days: Days = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Like `run_report`, but read the stored ledger in the output directory.

    This is the cheap way to rerun a report after late-arriving alarms, or a roster or rule change.
    """
    recon = LedgerReconciliation(
        tables.checked("event_log", "tenants"), output, rules, days
    )
    return _write_report(recon, output)


def run_report_in_stages(
    tables: SourceTables,
    output: str,
    days: Days = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Like `run_report`, but materialize the versions and the ledger for later jobs to reuse."""
    load_versions(tables, output)
    ledger_days = days.widened(rules.days_before, rules.days_after)
    run_ledger(with_stored_versions(tables, output), output, ledger_days)
    return run_report_from_ledger(tables, output, days, rules)


def read_report(
    spark: SparkSession,
    output: str,
    days: Days = ALL_DAYS,
    tenant_id: int | None = None,
) -> DataFrame:
    """Read the stored report for `days`, optionally filtered to one tenant."""
    report = REPORT_TABLE.at(spark, output).read(days)
    return (
        report if tenant_id is None else report.where(report["tenant_id"] == tenant_id)
    )


def flow_report(spark: SparkSession, source: str) -> DataFrame:
    """Return every issue and cancellation with its outcome, for all active tenants and days."""
    return run_report(SourceTables(spark, source), new_scratch_path(spark, "report"))


def sink_report(spark: SparkSession, source: str) -> DataFrame:
    """Run the staged report job and return the stored row count per tenant and report date."""
    report = run_report_in_stages(
        SourceTables(spark, source), new_scratch_path(spark, "stages")
    )
    by_report = report.groupBy("tenant_id", "report_date")
    return by_report.count().withColumnRenamed("count", "report_rows")


def _write_report(recon: Reconciliation, output: str) -> DataFrame:
    table = REPORT_TABLE.at(recon.tables.spark, output)
    run_with_quarantine(
        recon, output, lambda: table.replace(recon.report(), recon.days)
    )
    return table.read(recon.days)
