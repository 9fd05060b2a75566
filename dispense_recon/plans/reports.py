"""Views of the daily report, computed on demand without writing any output."""

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.plans.variants import LooseKeyReconciliation
from dispense_recon.rules import Rules
from dispense_recon.sources.tables import SourceTables


def outcome_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the units per outcome for each tenant and day: the four daily summary totals."""
    return Reconciliation.read(spark, source).totals()


def loose_key_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the daily totals for a source database that ignores case and trailing spaces."""
    return LooseKeyReconciliation(SourceTables(spark, source)).totals()


def legacy_flow_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the report in the legacy layout, for comparison with pre-migration reports."""
    return Reconciliation.read(spark, source, Rules(legacy=True)).report()
