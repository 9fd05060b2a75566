"""Sessions of repeated requests, used to detect failures that raised no alarm."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.alarms import EMPLOYEE_BIN_KEY
from dispense_recon.operators.ledger import IS_ISSUE
from dispense_recon.operators.sessions import find_sessions, join_session_events
from dispense_recon.plans.reconciliation import Reconciliation


def retry_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions where an employee retried a bin within minutes, with or without alarms."""
    recon = Reconciliation.read(spark, source)
    return find_retry_sessions(recon.ledger, recon.alarms)


def find_retry_sessions(
    ledger: DataFrame,
    alarms: DataFrame,
    max_gap: timedelta = timedelta(minutes=5),
    alarm_delay: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Find sessions of two or more issues per employee-bin pair, at most `max_gap` apart.

    The `alarms` output column counts the pair's alarms from the first issue until `alarm_delay`
    after the last.
    """
    session_timeout = max_gap + timedelta(microseconds=1)
    issues = ledger.where(IS_ISSUE).selectExpr(
        "*", "IF(status IS NULL, units, 0) AS open_qty"
    )
    sessions = (
        find_sessions(
            issues, EMPLOYEE_BIN_KEY, "trans_ts", session_timeout, sums=["open_qty"]
        )
        .withColumnRenamed("events", "issues")
        .where("issues >= 2")
    )
    alarm_counts = alarms.groupBy(*EMPLOYEE_BIN_KEY, "event_ts").count()
    return (
        join_session_events(
            sessions,
            alarm_counts,
            EMPLOYEE_BIN_KEY,
            "event_ts",
            session_timeout,
            grace=alarm_delay,
        )
        .groupBy(*sessions.columns)
        .agg(F.expr("coalesce(sum(count), 0) AS alarms"))
    )
