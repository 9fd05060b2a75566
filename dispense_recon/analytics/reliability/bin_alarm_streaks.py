"""Bins with alarms on consecutive days, indicating unresolved faults."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.bursts import find_alarm_bursts
from dispense_recon.plans.reconciliation import Reconciliation


def bin_alarm_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Return the bins that raised alarms on three or more consecutive days."""
    return find_streaks(Reconciliation.read(spark, source).alarms)


def find_streaks(alarms: DataFrame, min_days: int = 3) -> DataFrame:
    """Return each streak of at least `min_days` consecutive days on which a bin raised alarms."""
    truncated_alarms = alarms.withColumn(
        "event_ts", F.expr("CAST(report_date AS TIMESTAMP_NTZ)")
    )
    streak_days_sql = "datediff(CAST(end_ts AS DATE), CAST(start_ts AS DATE)) + 1"
    streaks = find_alarm_bursts(
        truncated_alarms, timedelta(days=2), F.expr(streak_days_sql) >= min_days
    )
    return streaks.selectExpr(
        "crib_bin",
        "CAST(start_ts AS DATE) AS first_date",
        "CAST(end_ts AS DATE) AS last_date",
        f"{streak_days_sql} AS streak_days",
        "alarms",
        "employees_hit",
    )
