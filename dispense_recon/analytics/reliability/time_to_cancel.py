"""Time-to-cancellation metrics for no-drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.times import seconds_between
from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.ordered import with_row_numbers
from dispense_recon.plans.reconciliation import Reconciliation


def time_to_cancel(spark: SparkSession, source: str) -> DataFrame:
    """Return each tenant's cancelled incident count and cancellation delay quantiles."""
    return compute_cancellation_delays(Reconciliation.read(spark, source).balance())


def compute_cancellation_delays(balance: DataFrame) -> DataFrame:
    """Compute each tenant's cancelled incident count and exact delay quantiles in seconds.

    The delay is the time from an incident's first alarm to its first cancellation, or 0 if the
    cancellation came first. Delays are ranked in range buckets, so no single task sorts all of a
    tenant's rows.
    """
    delay = seconds_between(
        "first_alarm_ts", "greatest(first_cancel_ts, first_alarm_ts)"
    )
    histogram = (
        balance.withColumn("delay", F.when(F.col("cancels") > 0, delay))
        .groupBy("tenant_id", "delay")
        .agg(F.expr("count(*) AS frequency"), F.expr("count(delay) AS cancelled"))
    )
    ranked = with_row_numbers(
        histogram, ["tenant_id"], ["delay"], "place", sums={"rank": "cancelled"}
    )
    tenant_totals = ranked.groupBy("tenant_id").agg(
        F.expr("sum(frequency) AS incidents"),
        F.expr("max(rank) AS cancelled_incidents"),
    )
    quantiles = (
        lookup_join(ranked, tenant_totals, ["tenant_id"])
        .groupBy("tenant_id")
        .agg(
            F.expr(
                "min(delay) FILTER (WHERE rank * 2 >= cancelled_incidents) AS median_seconds"
            ),
            F.expr(
                "min(delay) FILTER (WHERE rank * 10 >= cancelled_incidents * 9) AS p90_seconds"
            ),
            F.expr("max(delay) AS max_seconds"),
        )
    )
    return tenant_totals.join(quantiles, "tenant_id", "left")
