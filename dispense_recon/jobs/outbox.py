"""Build the outbox table: one summary email per active tenant and scheduled day."""

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.days import ALL_DAYS, Days
from dispense_recon.operators.notifications import compose_notifications, find_template
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.sources.schemas import NOTIFICATION, SOURCE_TABLES
from dispense_recon.sources.store import TableLayout
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import new_scratch_path

OUTBOX_TABLE = TableLayout(
    "outbox", NOTIFICATION, partition_by=("report_date",), sort_by=("tenant_id",)
)


def run_outbox(
    tables: SourceTables,
    output: str,
    days: Days = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return the emails for the scheduled days in `days`, without sending them.

    A rerun overwrites the partitions for `days`, so no tenant gets duplicate emails for a day.
    """
    scheduled_days = Reconciliation(
        tables.checked(*SOURCE_TABLES), rules, days
    ).scheduled_days
    recon = Reconciliation(tables, rules, scheduled_days)
    template = find_template(tables["mail_templates"])
    table = OUTBOX_TABLE.at(tables.spark, output)
    table.replace(compose_notifications(recon.totals(), recon.tenants, template), days)
    return table.read(days)


def notification_outbox(spark: SparkSession, source: str) -> DataFrame:
    """Return each active tenant's daily summary email: recipients, subject, body and report name."""
    return run_outbox(SourceTables(spark, source), new_scratch_path(spark, "outbox"))
