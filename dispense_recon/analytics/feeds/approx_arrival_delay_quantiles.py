"""Estimate upload delays to identify dispensers whose data misses the report run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.times import seconds_between
from dispense_recon.operators.versions import get_original_versions
from dispense_recon.sources.tables import SourceTables

_PERCENTILES = (50, 90, 99)


def approx_arrival_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 upload delay for each dispenser."""
    return estimate_delay_quantiles(SourceTables(spark, source)["crib_transactions"])


def estimate_delay_quantiles(
    transactions: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate per-crib percentiles of the delay in seconds from transaction to first arrival.

    Each estimate is an observed delay with a relative rank error of at most `1 / accuracy`. Tasks
    shuffle compact quantile sketches instead of raw delays, so high-volume cribs do not cause skew.
    """
    original_versions = get_original_versions(transactions)
    delay = seconds_between("trans_ts", "received_ts")
    quantiles = F.percentile_approx(
        delay, [percent / 100 for percent in _PERCENTILES], accuracy
    )
    return (
        original_versions.where("crib IS NOT NULL AND trans_ts IS NOT NULL")
        .groupBy("crib")
        .agg(
            F.expr("count(*) AS transaction_count"),
            *(
                quantiles[i].alias(f"p{percent}_seconds")
                for i, percent in enumerate(_PERCENTILES)
            ),
        )
    )
