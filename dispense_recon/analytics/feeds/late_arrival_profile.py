"""Profile late-arriving data to check whether the reporting lag is long enough."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.plans.reconciliation import Reconciliation

# Each window partition has one row per `lag_days` value, so its size is bounded by the date range.
_CUMULATIVE_SHARE = """
    sum(row_count) OVER (PARTITION BY row_kind ORDER BY lag_days)
        / sum(row_count) OVER (PARTITION BY row_kind) AS arrived_share
"""


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the cumulative share of alarms and transactions received by each day of lag."""
    recon = Reconciliation.read(spark, source)
    return profile_arrival_lag(recon.tables["crib_transactions"], recon.alarms)


def profile_arrival_lag(transactions: DataFrame, alarms: DataFrame) -> DataFrame:
    """Count alarms, new transactions and changed transactions by arrival lag in calendar days.

    Every version is first counted as a change, then each transaction's first version is
    reclassified as new using +1/-1 weights. This needs only aggregations, regardless of how many
    versions a transaction has.
    """
    arrivals = transactions.selectExpr(
        "trans_number", "received_ts", _lag_days_expr("trans_ts")
    )
    versions = arrivals.distinct()
    original_versions = versions.groupBy("trans_number").agg(
        F.expr("min_by(lag_days, received_ts) AS lag_days")
    )
    reclassify_expr = "stack(2, 'new_transaction', 1, 'changed_transaction', -1) AS (row_kind, weight)"
    return (
        alarms.selectExpr(
            _lag_days_expr("event_ts"), "'alarm' AS row_kind", "1 AS weight"
        )
        .union(
            versions.selectExpr(
                "lag_days", "'changed_transaction' AS row_kind", "1 AS weight"
            )
        )
        .union(original_versions.selectExpr("lag_days", reclassify_expr))
        .groupBy("row_kind", "lag_days")
        .agg(F.expr("sum(IF(lag_days IS NULL, 0, weight)) AS row_count"))
        .where("row_count > 0")
        .selectExpr("*", _CUMULATIVE_SHARE)
    )


def _lag_days_expr(event_time_col: str) -> str:
    return f"datediff(CAST(received_ts AS DATE), CAST({event_time_col} AS DATE)) AS lag_days"
