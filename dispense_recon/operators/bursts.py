"""Detect bursts of alarms per bin."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispense_recon.functions.times import time_bucket
from dispense_recon.operators.sessions import find_sessions, join_session_events


def find_burst_spans(alarms: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each bin's alarms by inactivity `gap`, giving `start_ts`, `end_ts` and `alarms`."""
    sessions = find_sessions(alarms, ["crib_bin"], "event_ts", gap)
    return sessions.withColumnRenamed("events", "alarms")


def find_alarm_bursts(
    alarms: DataFrame, gap: timedelta, condition: Column
) -> DataFrame:
    """Return bursts that satisfy `condition`, with the distinct employee count `employees_hit`."""
    spans = find_burst_spans(alarms, gap).where(condition)
    # A time bucket never spans two bursts, so one alarm per employee and bucket is enough.
    deduplicated_alarms = (
        alarms.groupBy(
            "crib_bin", "employee_id", time_bucket("event_ts", gap).alias("cell")
        )
        .agg(F.min("event_ts").alias("event_ts"))
        .drop("cell")
    )
    return (
        join_session_events(spans, deduplicated_alarms, ["crib_bin"], "event_ts", gap)
        .groupBy(*spans.columns)
        .agg(F.expr("count(DISTINCT employee_id) AS employees_hit"))
    )
