"""Queries on incident-level matching results."""

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.operators.alarms import INCIDENT, EMPLOYEE_BIN_KEY
from dispense_recon.operators.ordered import with_row_numbers
from dispense_recon.operators.totals import COUNTERS, aggregate_counters
from dispense_recon.plans.reconciliation import Reconciliation

_EVIDENCE_COLUMNS = ("tenant_id", *INCIDENT, "trans_number", "trans_ts", "quantity")


def incident_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return each tenant's incidents, with alarms reconciled against cancellations and open issues."""
    balance_df = Reconciliation.read(spark, source).balance()
    return balance_df.selectExpr(
        "tenant_id",
        *INCIDENT,
        "crib",
        "alarms",
        "cancels",
        "pending",
        "excess_cancels",
        "candidates",
        "matched",
        "unmatched",
    )


def reconciliation_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return the five counters per tenant and day, including scheduled days without alarms."""
    recon = Reconciliation.read(spark, source)
    return aggregate_counters(
        recon.balance(), recon.for_each_tenant(recon.runs.select("report_date"))
    )


def running_incident_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return incidents numbered in dispenser order per tenant and day, with running counter totals."""
    group = ["tenant_id", "report_date"]
    order = ["crib", *EMPLOYEE_BIN_KEY]
    balance_df = (
        Reconciliation.read(spark, source)
        .balance()
        .selectExpr(*group, *order, *COUNTERS)
    )
    running_sums = {f"running_{counter}": counter for counter in COUNTERS}
    return with_row_numbers(
        balance_df, group, order, "incident_seq", running_sums
    ).selectExpr(*group, *EMPLOYEE_BIN_KEY, "crib", "incident_seq", *running_sums)


def match_evidence(spark: SparkSession, source: str) -> DataFrame:
    """Return every transaction evaluated for an incident and its verdict, for resolving disputes."""
    evidence_df = Reconciliation.read(spark, source).evidence("quantity")
    return evidence_df.selectExpr(*_EVIDENCE_COLUMNS, "verdict", "candidate_rank")


def strict_no_drops(spark: SparkSession, source: str) -> DataFrame:
    """Return the issues to cancel, limited to incidents in which every pending alarm is matched."""
    evidence_df = Reconciliation.read(spark, source).evidence("quantity")
    fully_matched_df = evidence_df.where("verdict = 'chosen' AND candidates >= pending")
    return fully_matched_df.selectExpr(*_EVIDENCE_COLUMNS, "candidate_rank", "pending")
