"""Daily consumption totals by item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import IS_DELIVERED, sum_outcome_quantities
from dispense_recon.plans.reconciliation import Reconciliation


def daily_item_consumption(spark: SparkSession, source: str) -> DataFrame:
    """Return each tenant's daily consumption by item."""
    report = Reconciliation.read(spark, source).report(
        "item", "employee_id", "quantity"
    )
    return aggregate_by_item(report)


def aggregate_by_item(report: DataFrame) -> DataFrame:
    """Compute the four outcome totals and distinct employees served per tenant, day and item."""
    return report.groupBy("tenant_id", "report_date", "item").agg(
        *sum_outcome_quantities(),
        F.expr(
            f"count(DISTINCT IF({IS_DELIVERED}, employee_id, NULL)) AS employees_served"
        ),
    )
