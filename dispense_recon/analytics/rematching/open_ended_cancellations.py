"""Reconciliation of past report dates with an unbounded cancellation horizon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.alarms import INCIDENT, EMPLOYEE_BIN_KEY
from dispense_recon.operators.ledger import IS_CANCELLATION
from dispense_recon.operators.ranges import CribRangeIndex
from dispense_recon.plans.reconciliation import Reconciliation


def open_ended_cancellations(spark: SparkSession, source: str) -> DataFrame:
    """Recompute each incident's balance with no time limit on cancellations."""
    recon = Reconciliation.read(spark, source)
    return balance_without_horizon(recon.alarms, recon.ledger, recon.scope)


def balance_without_horizon(
    alarms: DataFrame, ledger: DataFrame, scope: CribRangeIndex
) -> DataFrame:
    """Compare each incident's cancellations in its two-day window with all from its date onward.

    Cancellations are aggregated per employee-bin pair and day, then accumulated in descending date
    order. This avoids joining each incident to its pair's later history and limits each window
    partition to one row per calendar day.
    """
    cancellations = ledger.where(IS_CANCELLATION).selectExpr(
        "CAST(trans_ts AS DATE) AS report_date", *EMPLOYEE_BIN_KEY, "trans_ts", "units"
    )
    daily_totals = (
        alarms.select(*INCIDENT, "crib")
        .unionByName(cancellations, allowMissingColumns=True)
        .groupBy(*INCIDENT)
        .agg(
            F.expr("max(crib) AS crib"),
            F.expr("count(crib) AS alarms"),
            F.expr("count(trans_ts) AS day_cancels"),
            F.expr("coalesce(sum(units), 0) AS day_qty"),
            F.expr("max(trans_ts) AS day_last_ts"),
        )
    )
    desc_window = (
        f"PARTITION BY {', '.join(EMPLOYEE_BIN_KEY)} ORDER BY report_date DESC"
    )
    incidents = daily_totals.selectExpr(
        "*",
        f"sum(day_cancels) OVER ({desc_window} RANGE 1 PRECEDING) AS cancels",
        f"sum(day_cancels) OVER ({desc_window}) AS open_cancels",
        f"sum(day_qty) OVER ({desc_window}) AS open_cancel_qty",
        f"max(day_last_ts) OVER ({desc_window}) AS last_cancel_ts",
    ).where("alarms > 0")
    return scope.covering(incidents).selectExpr(
        "tenant_id",
        *INCIDENT,
        "alarms",
        "cancels",
        "open_cancels",
        "open_cancel_qty",
        "greatest(alarms - open_cancels, 0) AS open_pending",
        "last_cancel_ts",
    )
