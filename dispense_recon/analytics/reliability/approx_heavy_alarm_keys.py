"""Heavy hitters: employee-bin pairs that account for a large share of all alarms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.alarms import EMPLOYEE_BIN_KEY
from dispense_recon.plans.reconciliation import Reconciliation


def approx_heavy_alarm_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the employee-bin pairs that each account for at least 0.1% of all alarms."""
    return find_heavy_hitters(Reconciliation.read(spark, source).alarms)


def find_heavy_hitters(alarms: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the employee-bin pairs with at least 1 / `share_denominator` of the fleet's alarms.

    An estimate would suffice, but the counts are exact: tasks pre-aggregate before the shuffle and
    the total reuses that shuffle, so a sketch would not save a scan of the log.
    """
    pair_counts = alarms.groupBy(*EMPLOYEE_BIN_KEY).agg(
        F.expr("count(*) AS estimated_alarms")
    )
    with_total = pair_counts.withColumn(
        "total_alarms", pair_counts.agg(F.sum("estimated_alarms")).scalar()
    )
    return with_total.where(f"estimated_alarms * {share_denominator} >= total_alarms")
