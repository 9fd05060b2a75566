"""No-drop rates per item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.statistics import wilson_lower_bound
from dispense_recon.operators.ledger import IS_ISSUE
from dispense_recon.plans.reconciliation import Reconciliation


def item_no_drop_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return the no-drop rate of each item."""
    return compute_no_drop_rates(Reconciliation.read(spark, source))


def compute_no_drop_rates(recon: Reconciliation) -> DataFrame:
    """Compute the fleet-wide share of each item's issues that were followed by an alarm.

    Rank by `rate_lower_bound` (the Wilson lower bound) so that small samples, such as one failure
    in two issues, do not rank first.
    """
    issue_counts = (
        recon.ledger.where(IS_ISSUE).groupBy("item").agg(F.expr("count(*) AS issues"))
    )
    failure_counts = (
        recon.alarms_with_latest_issue("item")
        .where("issue IS NOT NULL")
        .select("issue.item", "crib_bin", "issue.trans_number")
        .distinct()
        .groupBy("item")
        .agg(
            F.expr("count(*) AS failed_issues"),
            F.expr("count(DISTINCT crib_bin) AS failing_bins"),
        )
    )
    failed_issues = F.col("failed_issues")
    total_issues = F.col("issues")
    return (
        issue_counts.join(failure_counts, "item", "left")
        .fillna(0)
        .withColumn("failure_rate", failed_issues / total_issues)
        .withColumn("rate_lower_bound", wilson_lower_bound(failed_issues, total_issues))
    )
