"""Find changes to sent reports caused by late-arriving and corrected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.bloom import BloomFilter
from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.ledger import IS_CANCELLATION
from dispense_recon.operators.matching import (
    expand_to_report_dates,
    eligible_report_dates,
)
from dispense_recon.operators.schedule import get_first_runs
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.plans.variants import PointInTimeReconciliation
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import materialize

_KEY = ["tenant_id", "report_date", "trans_number", "run_id"]
_CHANGE_KIND = """
    CASE WHEN sent_outcome IS NULL THEN 'added'
         WHEN final_outcome IS NULL THEN 'removed'
         ELSE 'changed' END AS change_kind
"""


def report_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows that differ between each day's current report and its first run."""
    tables = SourceTables(spark, source)
    columns = ("trans_number", "quantity")
    full_recon = Reconciliation(tables)
    scheduled_recon = Reconciliation(tables, days=full_recon.scheduled_days)
    restatable_tables = tables.substituting(
        crib_transactions=select_restatable_versions(scheduled_recon)
    )
    first_run_recon = PointInTimeReconciliation(
        restatable_tables, get_first_runs(full_recon.runs)
    )
    final_report = Reconciliation(restatable_tables, days=first_run_recon.days).report(
        *columns
    )
    return compare_reports(
        first_run_recon.report(*columns),
        lookup_join(final_report, first_run_recon.runs, ["report_date"]),
    )


def select_restatable_versions(recon: Reconciliation) -> DataFrame:
    """Return all versions of the transactions that may differ between a run and the final report.

    These are cancellations, issues with any version that is a match candidate for an incident, and
    transactions with a version received on or after the day of a run that reports them. Any other
    transaction is identical in both reports or absent from both, and affects no other row. Every
    transaction is checked, using its number and two dates. The few Bloom filter false positives
    are harmless: they only add rows to the comparison.
    """
    versions = recon.tables["crib_transactions"]
    rules = recon.rules
    date_range = recon.days.widened(rules.days_before, None)
    recent_versions = versions.where(
        date_range.has_time("trans_ts")
        | date_range.has_time("received_ts")
        | F.isnull("received_ts")
    )
    is_late = f"max(CAST(received_ts AS DATE)) >= min(CAST(trans_ts AS DATE)) + {rules.lag_days}"
    is_restatable = F.expr(
        f"{is_late} OR any({IS_CANCELLATION} OR received_ts IS NULL) AS in_doubt"
    )
    late_or_cancellations = (
        recent_versions.groupBy("trans_number").agg(is_restatable).where("in_doubt")
    )

    incident_hashes = recon.alarms.selectExpr(
        "xxhash64(report_date, employee_id, crib_bin) AS incident"
    )
    candidates = expand_to_report_dates(
        recent_versions, eligible_report_dates(rules), rules
    ).selectExpr(
        "trans_number", "xxhash64(report_date, issued_to, crib_bin) AS incident"
    )
    alarm_matches = BloomFilter(
        incident_hashes, "incident", incident_hashes.count()
    ).passing(candidates)

    trans_numbers = late_or_cancellations.select("trans_number").union(
        alarm_matches.select("trans_number")
    )
    trans_numbers = materialize(trans_numbers, "restatable-numbers")
    return BloomFilter(trans_numbers, "trans_number", trans_numbers.count()).passing(
        versions
    )


def compare_reports(sent_report: DataFrame, final_report: DataFrame) -> DataFrame:
    """Return added, removed and changed rows. Both inputs must include the compared `run_id`."""
    return (
        _prefix_report_columns(sent_report, "sent")
        .join(_prefix_report_columns(final_report, "final"), _KEY, "full")
        .where(
            "NOT (sent_outcome <=> final_outcome AND sent_quantity <=> final_quantity)"
        )
        .selectExpr(
            *_KEY,
            _CHANGE_KIND,
            "sent_outcome",
            "sent_quantity",
            "final_outcome",
            "final_quantity",
        )
    )


def _prefix_report_columns(report: DataFrame, prefix: str) -> DataFrame:
    return report.selectExpr(
        *_KEY, f"outcome AS {prefix}_outcome", f"quantity AS {prefix}_quantity"
    )
