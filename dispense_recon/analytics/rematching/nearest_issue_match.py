"""As-of matching of alarms to issues by time of day, which the daily rules ignore."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.times import seconds_between
from dispense_recon.operators.alarms import EMPLOYEE_BIN_KEY
from dispense_recon.plans.reconciliation import Reconciliation


def nearest_issue_match(spark: SparkSession, source: str) -> DataFrame:
    """Match each alarm to the latest preceding issue, if any. Several alarms can share an issue."""
    matches = Reconciliation.read(spark, source).alarms_with_latest_issue("status")
    return matches.select(
        *EMPLOYEE_BIN_KEY,
        "event_ts",
        "alarms",
        "issue.trans_number",
        "issue.trans_ts",
        seconds_between("issue.trans_ts", "event_ts").alias("gap_seconds"),
        F.expr("IF(issue IS NULL, NULL, issue.status IS NULL) AS still_open"),
    )
