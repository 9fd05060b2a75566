"""Steps that match incidents to transactions to identify no-drop issues."""

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.operators.alarms import INCIDENT
from dispense_recon.plans.reconciliation import Reconciliation

_MATCH_COLUMNS = ("tenant_id", *INCIDENT, "trans_number", "trans_ts")


def join_explained_cancels(spark: SparkSession, source: str) -> DataFrame:
    """Join each incident to its matching cancellations."""
    return _select_incident_candidates(
        Reconciliation.read(spark, source), "role = 'cancel'"
    )


def join_candidate_issues(spark: SparkSession, source: str) -> DataFrame:
    """Join each incident to open issues for its employee and bin, on its day or in the lookback."""
    return _select_incident_candidates(
        Reconciliation.read(spark, source), "role != 'cancel'"
    )


def count_cancels(spark: SparkSession, source: str) -> DataFrame:
    """Count each incident's cancellations, in rows rather than units."""
    return (
        Reconciliation.read(spark, source)
        .balance()
        .select("tenant_id", *INCIDENT, "cancels")
    )


def pending_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return each incident's alarm count minus its cancellation count, floored at zero."""
    balance = Reconciliation.read(spark, source).balance()
    return balance.select("tenant_id", *INCIDENT, "alarms", "cancels", "pending")


def prefer_same_day(spark: SparkSession, source: str) -> DataFrame:
    """Rank each incident's same-day open issues, falling back to those in the lookback window."""
    evidence = Reconciliation.read(spark, source).evidence()
    return evidence.where("candidate_rank IS NOT NULL").select(
        *_MATCH_COLUMNS, "candidate_rank"
    )


def allocate_no_drops(spark: SparkSession, source: str) -> DataFrame:
    """Return each incident's top-ranked candidates, at most one per pending alarm."""
    evidence = Reconciliation.read(spark, source).evidence()
    return evidence.where("verdict = 'chosen'").select(
        *_MATCH_COLUMNS, "candidate_rank", "pending"
    )


def _select_incident_candidates(
    recon: Reconciliation, role_condition: str
) -> DataFrame:
    return recon.scope.covering(
        recon.met_offers().where(role_condition), "alarm_crib"
    ).select(*_MATCH_COLUMNS)
