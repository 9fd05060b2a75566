"""Aging report for no-drops pending cancellation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import units
from dispense_recon.operators.joins import cross_join_calendar
from dispense_recon.plans.reconciliation import Reconciliation

_AGE_BUCKET = """
    CASE WHEN age <= 7 THEN '0-7' WHEN age <= 14 THEN '8-14' WHEN age <= 30 THEN '15-30'
         ELSE '31+' END AS age_band
"""


def pending_backlog_aging(spark: SparkSession, source: str) -> DataFrame:
    """Summarize issues pending cancellation by tenant, cost center and age bucket."""
    recon = Reconciliation.read(spark, source)
    return bucket_backlog_by_age(
        recon.no_drops("trans_number", "cost_center", "quantity"), recon.runs
    )


def bucket_backlog_by_age(no_drops: DataFrame, runs: DataFrame) -> DataFrame:
    """Deduplicate no-drops and bucket them by days from first report date to the latest run."""
    backlog = no_drops.groupBy(
        "tenant_id", "trans_number", "cost_center", "quantity"
    ).agg(F.min("report_date").alias("listed_on"))
    latest_run = runs.selectExpr("CAST(max(run_ts) AS DATE) AS today").dropna()
    return (
        cross_join_calendar(backlog, latest_run)
        .withColumn("age", F.datediff("today", "listed_on"))
        .groupBy("tenant_id", "cost_center", F.expr(_AGE_BUCKET))
        .agg(
            F.expr("count(*) AS open_issues"),
            F.sum(units()).alias("open_qty"),
            F.min("listed_on").alias("oldest_date"),
        )
    )
