"""Weekly withdrawal statements per employee."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import (
    DELIVERED,
    IS_DELIVERED,
    NO_DROP,
    sum_outcome_quantities,
)
from dispense_recon.plans.reconciliation import Reconciliation

# Count active days with a weekday bitmask to avoid a second distinct aggregation.
_ACTIVE_DAYS = f"bit_count(bit_or(IF({IS_DELIVERED}, 1 << weekday(report_date), 0)))"
_PREVIOUS_WEEK_QTY = """
    sum(delivered_qty) OVER (
        PARTITION BY tenant_id, employee_id ORDER BY week_start
        RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING
    )
"""


def employee_withdrawals(spark: SparkSession, source: str) -> DataFrame:
    """Return weekly withdrawals per tenant and employee, with the previous week's quantity."""
    report = Reconciliation.read(spark, source).report(
        "item", "employee_id", "quantity"
    )
    return aggregate_by_employee_week(report)


def aggregate_by_employee_week(report: DataFrame) -> DataFrame:
    """Aggregate delivered and no-drop units per tenant, employee and week (starting Monday)."""
    return (
        report.where(F.col("outcome").isin(DELIVERED, NO_DROP))
        .groupBy(
            "tenant_id",
            "employee_id",
            F.expr("trunc(report_date, 'WEEK') AS week_start"),
        )
        .agg(
            *sum_outcome_quantities(DELIVERED, NO_DROP),
            F.expr(f"count(DISTINCT IF({IS_DELIVERED}, item, NULL)) AS distinct_items"),
            F.expr(f"CAST({_ACTIVE_DAYS} AS BIGINT) AS active_days"),
        )
        .selectExpr("*", f"coalesce({_PREVIOUS_WEEK_QTY}, 0) AS previous_week_qty")
    )
