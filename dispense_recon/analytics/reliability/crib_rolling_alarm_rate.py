"""Rolling alarm rates per dispenser, used to track degradation and recovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.ledger import IS_ISSUE
from dispense_recon.plans.reconciliation import Reconciliation

_TRAILING_WEEK_WINDOW = "PARTITION BY crib ORDER BY report_date RANGE 6 PRECEDING"


def crib_rolling_alarm_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the rolling 7-day rate of alarms per issue for each dispenser and day."""
    recon = Reconciliation.read(spark, source)
    return compute_rolling_alarm_rates(recon.alarms, recon.ledger)


def compute_rolling_alarm_rates(alarms: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute each crib's daily issue and alarm counts and its trailing 7-day alarms per issue."""
    issues = ledger.where(f"{IS_ISSUE} AND crib IS NOT NULL").selectExpr(
        "crib", "CAST(trans_ts AS DATE) AS report_date", "false AS is_alarm"
    )
    return (
        issues.unionByName(alarms.selectExpr("crib", "report_date", "true AS is_alarm"))
        .groupBy("crib", "report_date")
        .agg(
            F.expr("count_if(NOT is_alarm) AS issues"),
            F.expr("count_if(is_alarm) AS alarms"),
        )
        .selectExpr(
            "*",
            f"sum(issues) OVER ({_TRAILING_WEEK_WINDOW}) AS issues_7d",
            f"sum(alarms) OVER ({_TRAILING_WEEK_WINDOW}) AS alarms_7d",
        )
        .selectExpr("*", "try_divide(alarms_7d, issues_7d) AS alarm_rate_7d")
    )
