"""Parse no-drop alarms from the log and group them into incidents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispense_recon.functions.cribs import crib_number
from dispense_recon.functions.messages import begins_with_words, last_word, word_at
from dispense_recon.rules import DEFAULT_RULES, Rules

# Join key for matching alarms to transactions.
EMPLOYEE_BIN_KEY = ("employee_id", "crib_bin")
# An incident groups all alarms for one employee and bin on one day.
INCIDENT = ("report_date", *EMPLOYEE_BIN_KEY)

_REJECTION_REASON_SQL = """
    CASE WHEN employee_id IS NULL THEN 'too_short'
         WHEN crib IS NULL THEN 'bad_crib'
         WHEN event_ts IS NULL THEN 'no_time' END
"""


def is_system_event(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a log row comes from the dispenser program and has no record key."""
    return F.expr("log_key IS NULL") & (F.col("program_name") == rules.program_name)


def is_alarm(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a log row is a no-drop alarm, valid or malformed."""
    return is_system_event(rules) & begins_with_words(
        F.col("message"), rules.alarm_prefix
    )


def with_alarm_fields(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse every log row as an alarm, adding its fields and a rejection `reason` if invalid."""
    crib_bin = last_word("message")
    fields = {
        "report_date": F.to_date("event_ts"),
        "employee_id": word_at("message", rules.employee_token),
        "crib_bin": crib_bin,
        "crib": crib_number(crib_bin),
    }
    return log_df.withColumns(fields).withColumn(
        "reason", F.expr(_REJECTION_REASON_SQL)
    )


def is_accepted_alarm(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a row from `with_alarm_fields` is a valid alarm. Never null."""
    return (is_alarm(rules) & F.expr("reason IS NULL")).eqNullSafe(True)


def accepted_alarms(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per valid alarm. Duplicate log rows are separate failures and are kept."""
    return (
        with_alarm_fields(log_df.where(is_alarm(rules)), rules)
        .where("reason IS NULL")
        .selectExpr("event_ts", *INCIDENT, "crib", "received_ts")
    )


def rejected_alarms(log_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per malformed alarm, with the first rejection `reason` that applies."""
    return (
        with_alarm_fields(log_df.where(is_alarm(rules)), rules)
        .where("reason IS NOT NULL")
        .selectExpr("event_ts", "message", "received_ts", "reason")
    )


def count_incidents(alarms: DataFrame, key: Sequence[str] = INCIDENT) -> DataFrame:
    """Return one row per incident, with `alarm_crib`, the `alarms` count and `first_alarm_ts`."""
    return alarms.groupBy(*key).agg(
        F.expr("max(crib) AS alarm_crib"),
        F.expr("count(*) AS alarms"),
        F.expr("min(event_ts) AS first_alarm_ts"),
    )
