"""Propose cancellation transactions that reverse pending no-drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.ledger import IS_CANCELLATION
from dispense_recon.plans.reconciliation import Reconciliation


def cancellation_proposals(spark: SparkSession, source: str) -> DataFrame:
    """Return one ready-to-book cancellation for each no-drop issue that is not yet cancelled."""
    recon = Reconciliation.read(spark, source)
    return build_cancellation_proposals(
        recon.evidence("crib", "quantity"), recon.transactions
    )


def build_cancellation_proposals(
    evidence: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build a cancellation row for each chosen issue, with its first report date as `listed_on`.

    The work list repeats an issue per tenant and report date and strips spaces from its codes,
    whereas a cancellation must be booked exactly once with the issue's original keys. An issue is
    therefore skipped if any cancellation in the current `transactions` references it, however late.

    The quantity is the negated issue quantity, even if the original sign was wrong. Issues whose
    quantity is null, is 0 or overflows when negated cannot be reversed and are excluded.
    """
    cancelled_keys = (
        transactions.where(IS_CANCELLATION).select("related_key").distinct()
    )
    return (
        evidence.where("verdict = 'chosen'")
        .groupBy(
            F.col("trans_number").alias("related_key"),
            "crib",
            "crib_bin",
            "item",
            F.col("employee_id").alias("issued_to"),
            F.expr("try_subtract(0, quantity) AS quantity"),
            F.lit("CANCL").alias("trans_type"),
        )
        .agg(F.min("report_date").alias("listed_on"))
        .where("quantity != 0")
        .join(cancelled_keys, "related_key", "left_anti")
    )
