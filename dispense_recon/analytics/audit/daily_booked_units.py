"""Control totals computed independently of alarm matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.ranges import CribRangeIndex
from dispense_recon.operators.totals import BOOKING_METRICS, aggregate_bookings
from dispense_recon.plans.reconciliation import Reconciliation


def daily_booked_units(spark: SparkSession, source: str) -> DataFrame:
    """Return control totals of each tenant's daily bookings before alarm matching."""
    recon = Reconciliation.read(spark, source)
    return aggregate_daily_bookings(recon.ledger, recon.scope)


def aggregate_daily_bookings(
    ledger: DataFrame, range_index: CribRangeIndex
) -> DataFrame:
    """Aggregate booked rows and units of open issues and cancellations per tenant and day."""
    crib_totals = aggregate_bookings(
        ledger, "crib", F.to_date("trans_ts").alias("report_date")
    )
    return (
        range_index.covering(crib_totals)
        .groupBy("tenant_id", "report_date")
        .agg(*(F.sum(metric).alias(metric) for metric in BOOKING_METRICS))
    )
