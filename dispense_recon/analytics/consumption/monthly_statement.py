"""Monthly totals over deduplicated transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import (
    CANCELLED_NO_DROP,
    NO_DROP,
    outcome_from_rank,
    sum_outcome_quantities,
    outcome_rank,
)
from dispense_recon.plans.reconciliation import Reconciliation


def monthly_statement(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly totals per tenant, counting each transaction once."""
    report = Reconciliation.read(spark, source).report(
        "trans_number", "trans_ts", "quantity"
    )
    return aggregate_by_month(report)


def aggregate_by_month(report: DataFrame) -> DataFrame:
    """Aggregate outcome totals by tenant and transaction month.

    If a transaction appears in two daily reports, the alarm-matched outcome takes precedence.
    """
    month_start = F.expr("trunc(CAST(trans_ts AS DATE), 'MONTH') AS month_start")
    is_alarm_matched = F.col("outcome").isin(NO_DROP, CANCELLED_NO_DROP)
    return (
        report.groupBy("tenant_id", month_start, "trans_number", "quantity")
        .agg(
            outcome_from_rank(F.max_by(outcome_rank(), is_alarm_matched)).alias(
                "outcome"
            )
        )
        .groupBy("tenant_id", "month_start")
        .agg(F.expr("count(*) AS transaction_count"), *sum_outcome_quantities())
    )
