"""Approximate distinct counts of employees affected by no-drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.ledger import IS_OPEN_ISSUE
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.sources.tables import SourceTables

# 2**14 registers give a standard error below 1%. Low-cardinality sketches stay small.
_HLL_PRECISION = 14
_METRIC_COLUMNS = ("employees_served", "employees_hit")


def approx_affected_employees(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each tenant's employees served and affected by no-drops over a rolling week."""
    return estimate_affected_employees(SourceTables(spark, source))


def estimate_affected_employees(
    tables: SourceTables, window_days: int = 7
) -> DataFrame:
    """Estimate the number of employees served and affected per tenant and scheduled day.

    Both metrics are distinct counts over the trailing `window_days`. Each tenant and day is
    aggregated into two HyperLogLog sketches, so overlapping windows merge sketches, not raw IDs.
    """
    scheduled_recon = Reconciliation(tables)
    recon = Reconciliation(
        tables, days=scheduled_recon.scheduled_days.widened(window_days - 1, 0)
    )
    # Hash employee IDs first because the sketch would skip an empty ID.
    served = recon.ledger.where(IS_OPEN_ISSUE).selectExpr(
        "crib",
        "CAST(trans_ts AS DATE) AS day",
        "xxhash64(employee_id) AS employees_served",
    )
    affected = recon.alarms.selectExpr(
        "crib", "report_date AS day", "xxhash64(employee_id) AS employees_hit"
    )
    estimates = (
        recon.scope.covering(served.unionByName(affected, allowMissingColumns=True))
        .groupBy("tenant_id", "day")
        .agg(
            *(
                F.hll_sketch_agg(metric, _HLL_PRECISION).alias(metric)
                for metric in _METRIC_COLUMNS
            )
        )
        .selectExpr(
            "*", f"explode(sequence(day, day + {window_days - 1})) AS report_date"
        )
        .groupBy("tenant_id", "report_date")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(metric)).alias(metric)
                for metric in _METRIC_COLUMNS
            )
        )
    )
    tenant_dates = recon.for_each_tenant(scheduled_recon.runs.select("report_date"))
    return tenant_dates.join(estimates, ["tenant_id", "report_date"], "left").fillna(0)
