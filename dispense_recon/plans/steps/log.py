"""Steps that derive incidents from the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.alarms import (
    INCIDENT,
    EMPLOYEE_BIN_KEY,
    is_alarm,
    is_system_event,
    with_alarm_fields,
)
from dispense_recon.operators.ordered import with_row_numbers
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.sources.tables import SourceTables


def scan_event_log(spark: SparkSession, source: str) -> DataFrame:
    """Return the timestamp and message of every log row."""
    return _read_event_log(spark, source).select("event_ts", "message")


def filter_system_events(spark: SparkSession, source: str) -> DataFrame:
    """Return the dispenser program's log rows that do not reference a specific record."""
    return (
        _read_event_log(spark, source)
        .where(is_system_event())
        .select("event_ts", "message")
    )


def filter_report_day(spark: SparkSession, source: str) -> DataFrame:
    """Return the log rows for days reported by a scheduled run, with their report date."""
    recon = Reconciliation.read(spark, source)
    log = recon.tables.log(recon.scheduled_days)
    return log.select(F.to_date("event_ts").alias("report_date"), "event_ts", "message")


def filter_alarms(spark: SparkSession, source: str) -> DataFrame:
    """Return the system events with the no-drop alarm prefix, including malformed ones."""
    return (
        _read_event_log(spark, source).where(is_alarm()).select("event_ts", "message")
    )


def extract_alarm_fields(spark: SparkSession, source: str) -> DataFrame:
    """Return every alarm with its parsed employee and bin, before validation."""
    parsed = with_alarm_fields(filter_alarms(spark, source))
    return parsed.select("event_ts", "message", *EMPLOYEE_BIN_KEY)


def extract_crib(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct bin names that end alarm messages, each with its parsed crib, if any."""
    return (
        with_alarm_fields(filter_alarms(spark, source))
        .select("crib_bin", "crib")
        .distinct()
    )


def join_tenant_scope(spark: SparkSession, source: str) -> DataFrame:
    """Return each parseable alarm once per active tenant that covers its crib."""
    recon = Reconciliation.read(spark, source)
    return recon.scope.covering(recon.alarms).select(
        "tenant_id", *INCIDENT, "crib", "event_ts"
    )


def count_alarms(spark: SparkSession, source: str) -> DataFrame:
    """Return each tenant's incidents with their alarm counts."""
    recon = Reconciliation.read(spark, source)
    incidents = recon.incidents.withColumnRenamed("alarm_crib", "crib")
    return recon.scope.covering(incidents).select(
        "tenant_id", *INCIDENT, "crib", "alarms"
    )


def distinct_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Return each tenant's incidents: the distinct (day, employee, bin) keys of its alarms."""
    return count_alarms(spark, source).drop("alarms")


def sort_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Add each incident's `position` per tenant and day, ordered by crib, employee and bin."""
    incidents = distinct_incidents(spark, source)
    return with_row_numbers(
        incidents, ["tenant_id", "report_date"], ["crib", *EMPLOYEE_BIN_KEY], "position"
    )


def _read_event_log(spark: SparkSession, source: str) -> DataFrame:
    return SourceTables(spark, source)["event_log"]
