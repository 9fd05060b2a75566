"""Stock discrepancies caused by losses, sign errors or missing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.ordered import with_previous
from dispense_recon.operators.stock import READING_ORDER, get_stock_readings
from dispense_recon.plans.reconciliation import Reconciliation


def stock_continuity_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Return transactions after which a bin's recorded stock differs from the expected level."""
    recon = Reconciliation.read(spark, source)
    return find_stock_discrepancies(
        get_stock_readings(recon.transactions, recon.tables["stations"])
    )


def find_stock_discrepancies(readings: DataFrame) -> DataFrame:
    """Return readings that differ from the previous reading minus the transaction quantity.

    A negative `difference` indicates a loss.
    """
    stock_levels = readings.select("crib_bin", *READING_ORDER, "quantity", "bin_qty")
    lag_fields = F.struct("trans_number", "bin_qty")
    return (
        with_previous(stock_levels, ["crib_bin"], READING_ORDER, lag_fields)
        .selectExpr(
            "trans_number",
            "crib_bin",
            "trans_ts",
            "previous.trans_number AS previous_number",
            "CAST(previous.bin_qty AS BIGINT) - coalesce(quantity, 0) AS expected_qty",
            "bin_qty",
        )
        .selectExpr("*", "bin_qty - expected_qty AS difference")
        .where("difference != 0")
    )
