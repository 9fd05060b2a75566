"""Steps that build the report from matched transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import CANCELLED_OTHER, outcome_rank
from dispense_recon.operators.labelling import label_candidates
from dispense_recon.operators.ordered import with_row_numbers
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.sources.report_files import rename_to_csv_headers


def label_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Return all labels per tenant, day and transaction; a no-drop is also labelled delivered."""
    recon = Reconciliation.read(spark, source)
    labelled = label_candidates(recon.marked_offers(), recon.scope, list_twice=True)
    return labelled.select("tenant_id", "report_date", "trans_number", "outcome")


def union_with_precedence(spark: SparkSession, source: str) -> DataFrame:
    """Return one label per tenant, day and transaction; incident labels take precedence."""
    return Reconciliation.read(spark, source).report("trans_number")


def anti_join_other_cancels(spark: SparkSession, source: str) -> DataFrame:
    """Return each tenant's cancellations that match none of its incidents on the same day."""
    report = Reconciliation.read(spark, source).report(
        "trans_number", "trans_ts", "quantity"
    )
    return report.where(F.col("outcome") == CANCELLED_OTHER).drop("outcome")


def all_tenant_reports(spark: SparkSession, source: str) -> DataFrame:
    """Return the report for all active tenants and days as one lazy plan, without writing it."""
    return Reconciliation.read(spark, source).report()


def project_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the report with its columns renamed to the tenant-facing CSV headers."""
    return rename_to_csv_headers(all_tenant_reports(spark, source))


def order_report(spark: SparkSession, source: str) -> DataFrame:
    """Add each report row's `position` per tenant and day, ordered by outcome, then by time."""
    report = Reconciliation.read(spark, source).report("trans_number", "trans_ts")
    with_outcome_rank = report.withColumn("block", outcome_rank())
    order_by = ["block", "trans_ts", "trans_number"]
    return with_row_numbers(
        with_outcome_rank, ["tenant_id", "report_date"], order_by, "position"
    ).drop("block")
