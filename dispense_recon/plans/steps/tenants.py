"""Steps that derive email fields from the tenant roster and the run schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.mail import report_name, format_subject
from dispense_recon.operators.notifications import (
    compose_notifications,
    find_template,
    with_recipients,
)
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.sources.roster_file import read_roster_file, write_roster_file
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import new_scratch_path


def source_tenants(spark: SparkSession, source: str) -> DataFrame:
    """Export the roster to CSV and read it back, without validation."""
    path = new_scratch_path(spark, "roster")
    write_roster_file(SourceTables(spark, source)["tenants"], path)
    return read_roster_file(spark, path)


def filter_active_tenants(spark: SparkSession, source: str) -> DataFrame:
    """Return the active tenants with their crib bounds."""
    return Reconciliation.read(spark, source).tenants.drop("inactive", "roster_state")


def expand_crib_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Expand each active tenant's range into one row per crib number."""
    return Reconciliation.read(spark, source).tenant_cribs()


def report_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return the report date and lookback date for each run and active tenant."""
    recon = Reconciliation.read(spark, source)
    return recon.for_each_tenant(recon.runs).selectExpr(
        "run_id", "tenant_id", "report_date", "report_date - 1 AS lookback_date"
    )


def split_recipients(spark: SparkSession, source: str) -> DataFrame:
    """Return each active tenant's email addresses as an array and as a `To` header."""
    tenants = with_recipients(Reconciliation.read(spark, source).tenants)
    return tenants.select("tenant_id", "recipients", "to_header")


def format_titles(spark: SparkSession, source: str) -> DataFrame:
    """Return the email subject and report name for each active tenant and scheduled day."""
    recon = Reconciliation.read(spark, source)
    report_date = F.col("report_date")
    return recon.for_each_tenant(recon.runs.select(report_date), "tenant_name").select(
        "tenant_id",
        report_date,
        format_subject("tenant_name", report_date).alias("subject"),
        report_name(report_date).alias("report_name"),
    )


def render_summary(
    spark: SparkSession, source: str, template_name: str = "daily"
) -> DataFrame:
    """Preview an email template by rendering it with each tenant's daily totals."""
    recon = Reconciliation.read(spark, source)
    template = find_template(recon.tables["mail_templates"], template_name)
    notifications = compose_notifications(recon.totals(), recon.tenants, template)
    return notifications.select("tenant_id", "report_date", "html_body")
