"""Bins ranked by alarm rate, used to prioritize maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.ledger import IS_ISSUE
from dispense_recon.operators.ordered import first_per_group
from dispense_recon.operators.ranges import CribRangeIndex
from dispense_recon.plans.reconciliation import Reconciliation


def worst_bins(spark: SparkSession, source: str) -> DataFrame:
    """Return each tenant's ten bins with the most alarms per issue."""
    recon = Reconciliation.read(spark, source)
    return rank_bins(recon.alarms, recon.ledger, recon.scope)


def rank_bins(
    alarms: DataFrame,
    ledger: DataFrame,
    scope: CribRangeIndex,
    top_n: int = 10,
    min_issues: int = 10,
) -> DataFrame:
    """Return each tenant's `top_n` bins by alarms per issue, requiring at least `min_issues`."""
    alarm_counts = alarms.groupBy("crib_bin").agg(
        F.expr("max(crib) AS crib"), F.expr("count(*) AS alarms")
    )
    issue_counts = (
        ledger.where(IS_ISSUE).groupBy("crib_bin").agg(F.expr("count(*) AS issues"))
    )
    eligible_bins = alarm_counts.join(
        issue_counts.where(F.col("issues") >= min_issues), "crib_bin"
    )
    alarm_rates = scope.covering(eligible_bins).withColumn(
        "alarm_rate", F.expr("alarms / issues")
    )
    order_by = [F.desc("alarm_rate"), F.desc("alarms"), "crib_bin"]
    return first_per_group(
        alarm_rates, ["tenant_id"], order_by, top_n, "bin_rank"
    ).select("tenant_id", "bin_rank", "crib_bin", "alarms", "issues", "alarm_rate")
