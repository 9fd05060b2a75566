"""Daily closing stock snapshots per bin."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.stock import get_stock_readings
from dispense_recon.plans.reconciliation import Reconciliation


def bin_closing_stock(spark: SparkSession, source: str) -> DataFrame:
    """Return each bin's daily closing stock from the first scheduled day to the last."""
    recon = Reconciliation.read(spark, source)
    readings = get_stock_readings(recon.transactions, recon.tables["stations"])
    return compute_closing_stock(readings, *recon.scheduled_days.ends)


def compute_closing_stock(
    readings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each bin's latest reading as of each day in the range, forward-filling gaps.

    Readings are first reduced to one per bin and day, with all earlier history assigned to
    `start_date`. Each daily reading is then forward-filled until the bin's next one.
    """
    start_date_sql = f"DATE'{start_date}'"
    end_date_sql = f"DATE'{end_date}'"
    closing_readings = (
        readings.selectExpr(
            "*", f"greatest(CAST(trans_ts AS DATE), {start_date_sql}) AS day"
        )
        .where(f"day <= {end_date_sql}")
        .groupBy("crib_bin", "day")
        .agg(
            F.expr("max(struct(trans_ts, trans_number, bin_qty, item)) AS closing"),
            F.expr("count_if(CAST(trans_ts AS DATE) = day) AS readings"),
        )
    )
    valid_to_sql = f"coalesce(lead(day) OVER (PARTITION BY crib_bin ORDER BY day) - 1, {end_date_sql})"
    return (
        closing_readings.selectExpr("*", f"{valid_to_sql} AS last_day")
        .selectExpr("*", "explode(sequence(day, last_day)) AS stock_date")
        .selectExpr(
            "crib_bin",
            "stock_date",
            "closing.bin_qty AS closing_qty",
            "closing.item",
            "closing.trans_ts AS reading_ts",
            "IF(stock_date = day, readings, 0) AS movements",
        )
    )
