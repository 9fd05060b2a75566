"""Book stock readings for each bin."""

from pyspark.sql import DataFrame

from dispense_recon.operators.joins import lookup_join

READING_ORDER = ("trans_ts", "trans_number")


def get_stock_readings(transactions: DataFrame, stations: DataFrame) -> DataFrame:
    """Return transactions of any type or status with a timestamp, a bin quantity and a known bin."""
    readings_df = transactions.where("trans_ts IS NOT NULL AND bin_qty IS NOT NULL")
    return lookup_join(
        readings_df, stations.select("crib_bin").distinct(), ["crib_bin"], "left_semi"
    )
