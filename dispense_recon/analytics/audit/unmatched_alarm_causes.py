"""Diagnose why pending alarms have no matching issue to cancel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.alarms import INCIDENT
from dispense_recon.operators.joins import with_match_flag
from dispense_recon.operators.ledger import IS_ISSUE
from dispense_recon.operators.matching import eligible_report_dates
from dispense_recon.plans.reconciliation import Reconciliation

_CAUSE = """
    CASE WHEN NOT employee_known THEN 'unknown_employee'
         WHEN NOT station_known THEN 'unknown_station'
         WHEN candidates > 0 THEN 'too_few_issues'
         WHEN some_item_unknown THEN 'unknown_item'
         WHEN some_issue_closed THEN 'issue_closed'
         ELSE 'no_issue' END AS cause
"""


def unmatched_alarm_causes(spark: SparkSession, source: str) -> DataFrame:
    """Return, per incident, the reason its pending alarms have no matching issue to cancel."""
    return diagnose_unmatched_alarms(Reconciliation.read(spark, source))


def diagnose_unmatched_alarms(recon: Reconciliation) -> DataFrame:
    """Return each incident that has unmatched alarms, with the first applicable cause."""
    unmatched = recon.balance().where("unmatched > 0")
    unmatched = with_match_flag(
        unmatched, recon.tables["employees"], ["employee_id"], "employee_known"
    )
    unmatched = with_match_flag(
        unmatched, recon.tables["stations"], ["crib_bin"], "station_known"
    )
    return unmatched.join(
        _summarize_ineligible_issues(recon), list(INCIDENT), "left"
    ).selectExpr("tenant_id", *INCIDENT, "unmatched", _CAUSE)


def _summarize_ineligible_issues(recon: Reconciliation) -> DataFrame:
    """Summarize, per incident key, why issues in its time window were not match candidates."""
    issues = recon.transactions.where(IS_ISSUE).withColumnRenamed(
        "issued_to", "employee_id"
    )
    return (
        with_match_flag(issues, recon.tables["inventory"], ["item"], "item_known")
        .where("NOT item_known OR status IS NOT NULL")
        .withColumn("report_date", F.explode(eligible_report_dates(recon.rules)))
        .groupBy(*INCIDENT)
        .agg(
            F.expr("bool_or(NOT item_known) AS some_item_unknown"),
            F.expr("bool_or(status IS NOT NULL) AS some_issue_closed"),
        )
    )
