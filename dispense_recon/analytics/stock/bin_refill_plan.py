"""Refill plan for bins projected to run out of stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.days import Days
from dispense_recon.operators.ledger import IS_OPEN_ISSUE
from dispense_recon.operators.stock import get_stock_readings
from dispense_recon.plans.reconciliation import Reconciliation

USAGE_WINDOW_DAYS = 28


def bin_refill_plan(spark: SparkSession, source: str, cover_days: int = 7) -> DataFrame:
    """Return refill quantities for bins running out within `cover_days` of the last scheduled day."""
    recon = Reconciliation.read(spark, source)
    return plan_refills(recon, recon.scheduled_days.ends[1], cover_days)


def plan_refills(recon: Reconciliation, as_of_date: date, cover_days: int) -> DataFrame:
    """Return bins whose closing stock on `as_of_date` covers fewer than `cover_days` of usage.

    The usage rate is based on the units of a bin's open issues over the trailing
    `USAGE_WINDOW_DAYS`. No table records bin capacity, so `full_qty` is the bin's historical
    maximum stock. Negative stock is treated as zero.
    """
    readings = get_stock_readings(recon.transactions, recon.tables["stations"])
    stock = (
        readings.where(Days.between(last=as_of_date).has_time("trans_ts"))
        .groupBy("crib_bin")
        .agg(
            F.expr("max(struct(trans_ts, trans_number, bin_qty, item)) AS closing"),
            F.expr("greatest(max(bin_qty), 0) AS full_qty"),
        )
    )
    usage_window = Days.of([as_of_date]).widened(USAGE_WINDOW_DAYS - 1, 0)
    issues = Reconciliation(recon.tables, days=usage_window).ledger.where(IS_OPEN_ISSUE)
    issues_by_bin = issues.where(usage_window.has_time("trans_ts")).groupBy("crib_bin")
    return (
        stock.join(issues_by_bin.agg(F.sum("units").alias("demand_qty")), "crib_bin")
        .selectExpr(
            "crib_bin",
            "closing.item",
            "closing.bin_qty AS closing_qty",
            "full_qty",
            "demand_qty",
            f"try_divide({USAGE_WINDOW_DAYS}L * greatest(closing.bin_qty, 0), demand_qty) AS days_left",
            "full_qty - greatest(closing.bin_qty, 0) AS refill_qty",
        )
        .where(F.col("days_left") < cover_days)
    )
