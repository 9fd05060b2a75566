"""Validate each cancellation against the issue it references."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.alarms import EMPLOYEE_BIN_KEY
from dispense_recon.operators.joins import with_match_flag, lookup_join
from dispense_recon.operators.ledger import IS_CANCELLATION, IS_ISSUE
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.sources.workspace import materialize

_MATCHES_ISSUE = (
    "(is_issue AND issued_to = employee_id AND issued_at = crib_bin) IS TRUE"
)
_LINK_STATE = """
    CASE WHEN related_key IS NULL THEN 'missing'
         WHEN still_open IS NULL THEN 'dangling'
         WHEN NOT fits THEN 'mismatch'
         WHEN trans_number != first_number THEN 'repeat'
         WHEN still_open THEN 'still_open'
         ELSE 'ok' END AS link_state
"""


def cancellation_link_audit(spark: SparkSession, source: str) -> DataFrame:
    """Validate each cancellation against its referenced issue and the alarms."""
    recon = Reconciliation.read(spark, source)
    return audit_cancellation_links(recon.ledger, recon.transactions, recon.alarms)


def audit_cancellation_links(
    ledger: DataFrame, transactions: DataFrame, alarms: DataFrame
) -> DataFrame:
    """Return each cancellation with its link state and whether it has a matching alarm.

    The referenced issue is looked up in all current `transactions`, not just those in the ledger.
    """
    targets = transactions.selectExpr(
        "trans_number AS related_key",
        f"{IS_ISSUE} AS is_issue",
        "issued_to",
        "crib_bin AS issued_at",
        "status IS NULL AS still_open",
    )
    joined = lookup_join(
        ledger.where(IS_CANCELLATION), targets, ["related_key"], "left"
    )
    links = materialize(
        joined.selectExpr(
            "trans_number",
            "related_key",
            *EMPLOYEE_BIN_KEY,
            "trans_ts",
            "still_open",
            f"{_MATCHES_ISSUE} AS fits",
        ),
        "links",
    )
    first_cancellations = (
        links.where("fits")
        .groupBy("related_key")
        .agg(F.expr("min(struct(trans_ts, trans_number)).trans_number AS first_number"))
    )
    alarm_days = alarms.selectExpr(
        *EMPLOYEE_BIN_KEY, "explode(array(report_date, report_date + 1)) AS day"
    )
    dated_links = lookup_join(
        links, first_cancellations, ["related_key"], "left"
    ).withColumn("day", F.to_date("trans_ts"))
    return with_match_flag(
        dated_links, alarm_days, [*EMPLOYEE_BIN_KEY, "day"], "explained"
    ).selectExpr("trans_number", "related_key", _LINK_STATE, "explained")
