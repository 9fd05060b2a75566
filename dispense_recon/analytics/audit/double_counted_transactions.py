"""Find transactions that are double-counted in multi-day totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import outcome_from_rank, outcome_rank, units
from dispense_recon.operators.matching import can_span_report_dates
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.rules import DEFAULT_RULES, Rules


def double_counted_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Return transactions that would be counted twice when summing a tenant's daily reports."""
    recon = Reconciliation.read(spark, source)
    return find_double_counts(
        recon.report("trans_number", "trans_ts", "trans_type", "quantity")
    )


def find_double_counts(report: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return transactions that appear in two daily reports of the same tenant, with both outcomes.

    These are late-evening issues matched to the next day's incident, and cancellations that also
    apply to the previous day. All other rows are filtered out before the shuffle.
    """
    return (
        report.where(can_span_report_dates(rules))
        .groupBy("tenant_id", "trans_number")
        .agg(
            F.min("report_date").alias("first_date"),
            outcome_from_rank(F.min_by(outcome_rank(), "report_date")).alias(
                "first_outcome"
            ),
            F.max("report_date").alias("last_date"),
            outcome_from_rank(F.max_by(outcome_rank(), "report_date")).alias(
                "last_outcome"
            ),
            F.max(units()).alias("units"),
        )
        .where("first_date < last_date")
    )
