"""Log message patterns, used to detect alarms that the parser misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.messages import message_pattern
from dispense_recon.operators.alarms import is_accepted_alarm, with_alarm_fields
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.sources.tables import SourceTables


def log_message_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the full event log by message pattern."""
    return count_patterns(SourceTables(spark, source)["event_log"])


def count_patterns(event_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count log rows and accepted alarms per program and message pattern."""
    return (
        with_alarm_fields(event_log, rules)
        .groupBy(
            F.expr("coalesce(program_name, '') AS program_name"),
            message_pattern("message").alias("message_pattern"),
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.count_if(is_accepted_alarm(rules)).alias("alarms"),
            F.expr("min(event_ts) AS first_ts"),
            F.expr("max(event_ts) AS last_ts"),
        )
    )
