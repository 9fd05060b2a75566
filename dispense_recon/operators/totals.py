"""Aggregations of bookings, reports and incidents, zero-filled for expected keys without data."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import sum_outcome_quantities, units
from dispense_recon.operators.ledger import IS_CANCELLATION, IS_REPORTABLE

# Metrics that summarize a run's matching results.
COUNTERS = ("alarms", "cancels", "pending", "matched", "unmatched")

BOOKING_METRICS = ("open_issues", "open_issue_qty", "cancellations", "cancelled_qty")


def aggregate_bookings(transactions: DataFrame, *key_cols: Column | str) -> DataFrame:
    """Compute `BOOKING_METRICS` per key: counts and quantities of open issues and cancellations."""
    is_cancellation = F.expr(IS_CANCELLATION)
    return (
        transactions.where(IS_REPORTABLE)
        .groupBy(*key_cols)
        .agg(
            F.count_if(~is_cancellation).alias("open_issues"),
            F.sum(F.when(is_cancellation, 0).otherwise(units())).alias(
                "open_issue_qty"
            ),
            F.count_if(is_cancellation).alias("cancellations"),
            F.sum(F.when(is_cancellation, units()).otherwise(0)).alias("cancelled_qty"),
        )
    )


def aggregate_outcomes(report: DataFrame, expected_keys: DataFrame) -> DataFrame:
    """Compute `report_rows` and the four outcome totals, grouped by the columns of `expected_keys`.

    Every expected key appears in the result, even if it has no activity.
    """
    return _group_by_expected_keys(report, expected_keys, "outcome", "quantity").agg(
        F.expr("count(outcome) AS report_rows"), *sum_outcome_quantities()
    )


def aggregate_counters(balance: DataFrame, expected_keys: DataFrame) -> DataFrame:
    """Compute `incidents` and the five counters, grouped by the columns of `expected_keys`.

    Every expected key appears in the result, even if it has no alarms.
    """
    return _group_by_expected_keys(balance, expected_keys, *COUNTERS).agg(
        F.expr("count(alarms) AS incidents"),
        *(F.expr(f"coalesce(sum({counter}), 0) AS {counter}") for counter in COUNTERS),
    )


def _group_by_expected_keys(
    df: DataFrame, expected_keys: DataFrame, *value_cols: str
) -> GroupedData:
    key_cols = expected_keys.columns
    padded_df = df.selectExpr(*key_cols, *value_cols).unionByName(
        expected_keys, allowMissingColumns=True
    )
    return padded_df.groupBy(*key_cols)
