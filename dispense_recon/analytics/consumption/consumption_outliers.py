"""Detect employees whose consumption is far above that of their peers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import (
    DELIVERED,
    IS_DELIVERED,
    sum_outcome_quantities,
)
from dispense_recon.operators.joins import lookup_join
from dispense_recon.plans.reconciliation import Reconciliation

_PEER_GROUP = ("tenant_id", "job_role")
_PEER_WINDOW = f"PARTITION BY {', '.join(_PEER_GROUP)}"


def consumption_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return employees whose total consumption across all days is far above that of their peers."""
    report = Reconciliation.read(spark, source).report(
        "employee_id", "job_role", "quantity"
    )
    return find_outliers(report)


def find_outliers(
    report: DataFrame, min_peers: int = 5, threshold: float = 5
) -> DataFrame:
    """Return employees more than `threshold` MADs above the median for their tenant and job role.

    The MAD (median absolute deviation) has a lower bound of 1 and is returned as `spread`. Both
    medians are exact and computed from each group's histogram of totals. A group that consumed U
    units has at most about sqrt(2U) distinct totals, so window partitions stay small even for
    groups with millions of employees.
    """
    employee_totals = (
        report.where(IS_DELIVERED)
        .groupBy(*_PEER_GROUP, "employee_id")
        .agg(*sum_outcome_quantities(DELIVERED))
    )
    histogram = (
        employee_totals.groupBy(*_PEER_GROUP, "delivered_qty")
        .agg(F.expr("count(*) AS employees"))
        .selectExpr("*", f"sum(employees) OVER ({_PEER_WINDOW}) AS peers")
        .where(F.col("peers") >= min_peers)
    )
    histogram_with_median = _with_median(histogram, "delivered_qty", "median_qty")
    outlier_totals = (
        _with_median(
            histogram_with_median, "abs(delivered_qty - median_qty)", "deviation"
        )
        .selectExpr("*", "greatest(deviation, 1) AS spread")
        .selectExpr("*", "(delivered_qty - median_qty) / spread AS score")
        .where(F.col("score") > threshold)
    )
    return lookup_join(
        employee_totals, outlier_totals, [*_PEER_GROUP, "delivered_qty"]
    ).select(*employee_totals.columns, "peers", "median_qty", "spread", "score")


def _with_median(histogram: DataFrame, value_expr: str, output_col: str) -> DataFrame:
    """Add the peer group's median of `value_expr`, averaging the lower and upper medians."""
    cumulative_counts = histogram.selectExpr(
        "*",
        f"sum(employees) OVER ({_PEER_WINDOW} ORDER BY {value_expr}) AS _up_to_here",
    )
    lower, upper = (
        f"min(IF(_up_to_here * 2 {op} peers, {value_expr}, NULL)) OVER ({_PEER_WINDOW})"
        for op in (">=", ">")
    )
    return cumulative_counts.selectExpr(
        "* EXCEPT (_up_to_here)", f"({lower} + {upper}) / 2 AS {output_col}"
    )
