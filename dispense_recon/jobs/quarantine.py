"""Quarantine the rows that the reconciliation cannot use, so that none is silently dropped."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.days import ALL_DAYS, Days
from dispense_recon.operators.alarms import rejected_alarms
from dispense_recon.operators.orphans import find_orphans
from dispense_recon.operators.roster import validate_roster, filter_by_state
from dispense_recon.operators.versions import current_versions
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.session import run_concurrently
from dispense_recon.sources.schemas import MASTER_TABLES, TENANTS
from dispense_recon.sources.store import StoredTable, TableLayout
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import new_scratch_path

REJECTED_TENANTS = TableLayout(
    "quarantine/tenants",
    {**TENANTS, "roster_state": "string"},
    partition_by=("roster_state",),
    sort_by=tuple(TENANTS),
)

REJECTED_ALARMS = TableLayout(
    "quarantine/alarms",
    {
        "event_ts": "timestamp_ntz",
        "message": "string",
        "received_ts": "timestamp_ntz",
        "reason": "string",
        "log_date": "date",
    },
    partition_by=("log_date",),
    sort_by=("reason", "received_ts"),
)

ORPHANS = TableLayout(
    "quarantine/transactions",
    {
        "trans_number": "bigint",
        "trans_type": "string",
        "issued_to": "string",
        "item": "string",
        "crib_bin": "string",
        "quantity": "int",
        "no_time": "boolean",
        "unknown_employee": "boolean",
        "unknown_item": "boolean",
        "unknown_station": "boolean",
        "repairable": "boolean",
    },
    partition_by=("trans_type",),
    sort_by=("trans_number",),
)


def quarantine_tenants(tenants: DataFrame, output: str) -> StoredTable:
    """Overwrite the tenant quarantine table with the rejected roster rows."""
    table = REJECTED_TENANTS.at(tenants.sparkSession, output)
    table.replace(filter_by_state(validate_roster(tenants), "rejected"))
    return table


def quarantine_alarms(
    log: DataFrame, output: str, days: Days = ALL_DAYS, rules: Rules = DEFAULT_RULES
) -> StoredTable:
    """Overwrite the quarantine partitions for `days` with malformed alarms and their reasons."""
    missing_event_ts = F.expr("event_ts IS NULL") & days.has_time("received_ts")
    rejected = rejected_alarms(
        log.where(days.has_time("event_ts") | missing_event_ts), rules
    )
    table = REJECTED_ALARMS.at(log.sparkSession, output)
    table.replace(with_log_date(rejected), days)
    return table


def with_log_date(alarms: DataFrame) -> DataFrame:
    """Add the `log_date` partition column from `event_ts`, falling back to `received_ts`."""
    return alarms.selectExpr(
        "*", "CAST(coalesce(event_ts, received_ts) AS DATE) AS log_date"
    )


def quarantine_orphans(tables: SourceTables, output: str) -> StoredTable:
    """Write the issues and cancellations excluded from all reports, with data quality flags."""
    tables.checked("crib_transactions", *MASTER_TABLES)
    transactions = current_versions(tables["crib_transactions"])
    table = ORPHANS.at(tables.spark, output)
    table.replace(find_orphans(transactions, *(tables[name] for name in MASTER_TABLES)))
    return table


def run_with_quarantine(
    recon: Reconciliation, output: str, *actions: Callable[[], None]
) -> None:
    """Run a job's actions while concurrently quarantining its rejected roster rows and alarms."""
    tables = recon.tables
    log = tables.log(recon.days, untimed=True)
    run_concurrently(
        tables.spark,
        *actions,
        partial(quarantine_tenants, tables["tenants"], output),
        partial(quarantine_alarms, log, output, recon.days, recon.rules),
    )


def alarm_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Return the malformed alarms with their rejection reasons."""
    log = SourceTables(spark, source)["event_log"]
    return (
        quarantine_alarms(log, new_scratch_path(spark, "quarantine"))
        .read()
        .drop("log_date")
    )


def orphan_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Return the issues and cancellations excluded from all reports, with the reasons."""
    output = new_scratch_path(spark, "quarantine")
    return quarantine_orphans(SourceTables(spark, source), output).read()
