"""Discovery of additional log message patterns that indicate a failed drop.

Staff cancel a failed issue whether or not its alarm could be parsed. A pattern therefore indicates
a failure if the employee and bin it mentions have a much higher cancellation rate than ordinary
issues do. The unit of observation is a *case*: one employee, bin and day. A bin that repeats a
message all day thus counts only once.

A *message pattern* is the full message text with the employee, the bin and every other word that
contains a digit masked as `#`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.statistics import wilson_lower_bound
from dispense_recon.operators.alarms import (
    INCIDENT,
    is_accepted_alarm,
    with_alarm_fields,
)
from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.ledger import IS_CANCELLATION, IS_ISSUE
from dispense_recon.operators.matching import eligible_report_dates
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.session import run_concurrently
from dispense_recon.sources.workspace import materialize

_MESSAGE_PATTERN_KEY = ("program_name", "message_pattern", "known_alarm")
# Whitespace and punctuation delimit words, but a period does so only at the end of a sentence.
_WORD_PATTERN = r"(?:[^\s\p{Z},;:()\[\]=.]++|\.(?!\s|\z))++"


def failure_wording_discovery(spark: SparkSession, source: str) -> DataFrame:
    """Score log message patterns by whether they indicate that an item failed to drop."""
    return score_message_patterns(Reconciliation.read(spark, source))


def score_message_patterns(
    recon: Reconciliation, min_lift: float = 3, min_cases: int = 5
) -> DataFrame:
    """Return the cancellation rate of each message pattern that mentions an employee and a bin.

    `base_rate` is the cancellation rate of baseline cases, which have an issue but no alarm.
    `means_failure` is true if a pattern has at least `min_cases` cases and the lower bound of its
    rate is at least `min_lift` times the base rate. New discoveries are the rows where it is true
    and `known_alarm` is false; the known alarm is included as a benchmark. Other patterns are
    scored only on cases without a known alarm, so a harmless message that often co-occurs with one
    is not credited with its cancellation.
    """
    messages, cases = run_concurrently(
        recon.tables.spark,
        lambda: materialize(_distinct_daily_messages(recon), "messages"),
        lambda: materialize(_build_cases(recon), "cases"),
    )
    baseline_cases, baseline_cancellations = (
        cases.where("first_issue_ts IS NOT NULL AND NOT alarmed")
        .selectExpr("count(*)", "count_if(last_cancel_ts >= first_issue_ts)")
        .first()
    )
    base_rate = (baseline_cancellations + 1) / (baseline_cases + 2)

    mentions = (
        lookup_join(messages, _extract_employee_bin_pairs(messages, recon), ["digest"])
        .withColumn("message_pattern", _extract_message_pattern())
        .groupBy(*_MESSAGE_PATTERN_KEY, *INCIDENT)
        .agg(F.min("event_ts").alias("event_ts"))
    )
    successes = F.col("cancelled_cases")
    trials = F.col("cases")
    lower_bound = wilson_lower_bound(successes, trials)
    return (
        lookup_join(mentions, cases, INCIDENT, "left")
        .where("known_alarm OR alarmed IS NOT TRUE")
        .groupBy(*_MESSAGE_PATTERN_KEY)
        .agg(
            F.expr("count(*) AS cases"),
            F.expr("count_if(last_cancel_ts >= event_ts) AS cancelled_cases"),
        )
        .withColumns(
            {
                "cancel_rate": successes / trials,
                "rate_lower_bound": lower_bound,
                "base_rate": F.lit(base_rate),
                "means_failure": (trials >= min_cases)
                & (lower_bound >= min_lift * base_rate),
            }
        )
    )


def _extract_all_matches(pattern: str) -> Column:
    return F.regexp_extract_all("message", F.lit(pattern), 0)


def _extract_message_pattern() -> Column:
    def mask_token(token: Column) -> Column:
        is_variable = token.rlike("[0-9]") | token.isin(
            F.col("employee_id"), F.col("crib_bin")
        )
        return F.when(is_variable, "#").otherwise(token)

    return F.array_join(
        F.transform(_extract_all_matches(f"(?s){_WORD_PATTERN}|."), mask_token), ""
    )


def _distinct_daily_messages(recon: Reconciliation) -> DataFrame:
    """Deduplicate messages per program and day, and add each message's `digest`."""
    event_log = recon.tables["event_log"].dropna(subset=["event_ts", "message"])
    return (
        with_alarm_fields(event_log, recon.rules)
        .groupBy(
            F.expr("coalesce(program_name, '') AS program_name"),
            "message",
            is_accepted_alarm(recon.rules).alias("known_alarm"),
            "report_date",
        )
        .agg(F.min("event_ts").alias("event_ts"))
        .withColumn("digest", F.unhex(F.md5("message")))
    )


def _extract_employee_bin_pairs(
    messages: DataFrame, recon: Reconciliation
) -> DataFrame:
    """Return the first known employee and last known bin in each message, keyed by `digest`."""
    known_ids = (
        recon.tables["employees"]
        .selectExpr("employee_id AS word", "true AS is_employee")
        .union(recon.tables["stations"].selectExpr("crib_bin", "false"))
        .distinct()
    )
    distinct_messages = messages.select("digest", "message").distinct()
    words = distinct_messages.select(
        "digest",
        F.posexplode(_extract_all_matches(_WORD_PATTERN)).alias("place", "word"),
    )
    return (
        lookup_join(words, known_ids, ["word"])
        .groupBy("digest")
        .agg(
            F.expr("min_by(word, place) FILTER (WHERE is_employee) AS employee_id"),
            F.expr("max_by(word, place) FILTER (WHERE NOT is_employee) AS crib_bin"),
        )
        .dropna()
    )


def _build_cases(recon: Reconciliation) -> DataFrame:
    """Return each case's first issue time, last eligible cancellation time and `alarmed` flag."""
    transactions = (
        recon.ledger.where(f"{IS_ISSUE} OR {IS_CANCELLATION}")
        .withColumn("report_date", F.explode(eligible_report_dates(recon.rules)))
        .where("report_date <= CAST(trans_ts AS DATE)")
        .select(*INCIDENT, "trans_type", "trans_ts")
    )
    return (
        transactions.unionByName(
            recon.alarms.select(*INCIDENT), allowMissingColumns=True
        )
        .groupBy(*INCIDENT)
        .agg(
            F.expr(f"min(trans_ts) FILTER (WHERE {IS_ISSUE}) AS first_issue_ts"),
            F.expr(f"max(trans_ts) FILTER (WHERE {IS_CANCELLATION}) AS last_cancel_ts"),
            F.expr("bool_or(trans_type IS NULL) AS alarmed"),
        )
    )
