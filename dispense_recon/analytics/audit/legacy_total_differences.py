"""Find the totals that change when tenant reports migrate from the legacy layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import units
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.rules import Rules

_TOTAL_KEY = ("tenant_id", "report_date", "outcome")


def legacy_total_differences(spark: SparkSession, source: str) -> DataFrame:
    """Return daily totals that differ between the legacy and current layouts, with both values."""
    legacy_report = Reconciliation.read(spark, source, Rules(legacy=True)).report(
        "quantity"
    )
    return compare_totals(
        legacy_report, Reconciliation.read(spark, source).report("quantity")
    )


def compare_totals(legacy_report: DataFrame, current_report: DataFrame) -> DataFrame:
    """Return each tenant, day and outcome whose total units differ between the two reports."""
    zero = F.lit(0)
    return (
        legacy_report.select(
            *_TOTAL_KEY, units().alias("legacy_qty"), zero.alias("current_qty")
        )
        .union(current_report.select(*_TOTAL_KEY, zero, units()))
        .groupBy(*_TOTAL_KEY)
        .agg(
            F.sum("legacy_qty").alias("legacy_qty"),
            F.sum("current_qty").alias("current_qty"),
        )
        .where("legacy_qty != current_qty")
    )
