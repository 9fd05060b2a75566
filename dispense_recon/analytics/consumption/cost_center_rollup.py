"""Monthly cost center totals for chargeback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import TOTAL_COLUMNS, sum_outcome_quantities
from dispense_recon.plans.reconciliation import Reconciliation

_TENANT_KEY = ["tenant_id", "month_start"]
_COST_CENTER_KEY = [*_TENANT_KEY, "cost_center"]
_JOB_ROLE_KEY = [*_COST_CENTER_KEY, "job_role"]
_GROUP_LEVEL = """
    CASE WHEN cost_center IS NULL THEN 'tenant' WHEN job_role IS NULL THEN 'center' ELSE 'role' END
"""


def cost_center_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly chargeback totals per tenant and cost center."""
    recon = Reconciliation.read(spark, source)
    return roll_up_cost_centers(
        recon.report("employee_id", "cost_center", "job_role", "quantity")
    )


def roll_up_cost_centers(report: DataFrame) -> DataFrame:
    """Roll up monthly outcome totals at the job role, cost center and tenant levels."""
    employee_totals = (
        report.withColumn("month_start", F.trunc("report_date", "MONTH"))
        .groupBy(*_JOB_ROLE_KEY, "employee_id")
        .agg(*sum_outcome_quantities())
    )
    total_cols = TOTAL_COLUMNS.values()
    rolled_up = employee_totals.groupingSets(
        [_JOB_ROLE_KEY, _COST_CENTER_KEY, _TENANT_KEY], *_JOB_ROLE_KEY
    ).agg(
        *(F.sum(column).alias(column) for column in total_cols),
        F.expr("count(DISTINCT employee_id) AS employee_count"),
    )
    level_expr = f"{_GROUP_LEVEL} AS group_level"
    return rolled_up.selectExpr(
        *_TENANT_KEY,
        level_expr,
        "cost_center",
        "job_role",
        *total_cols,
        "employee_count",
    )
