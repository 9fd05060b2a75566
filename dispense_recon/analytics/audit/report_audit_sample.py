"""Deterministic report sampling that an auditor can reproduce with any SHA-256 tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.ordered import first_per_group
from dispense_recon.plans.reconciliation import Reconciliation

_STRATUM = ["tenant_id", "outcome"]
_SAMPLE_HASH = "sha2(concat_ws('|', tenant_id, report_date, trans_number), 256)"


def report_audit_sample(spark: SparkSession, source: str) -> DataFrame:
    """Sample up to 20 report rows per tenant and outcome across all days."""
    return draw_stratified_sample(
        Reconciliation.read(spark, source).report("trans_number")
    )


def draw_stratified_sample(report: DataFrame, sample_size: int = 20) -> DataFrame:
    """Return the `sample_size` rows with the smallest hash (`ticket`) per tenant and outcome.

    `weight` is the sampling weight: the number of report rows each sampled row represents.
    """
    stratum_counts = report.groupBy(*_STRATUM).agg(
        F.expr("count(trans_number) AS stratum_rows")
    )
    hashed = report.withColumn("ticket", F.expr(_SAMPLE_HASH))
    sampled = first_per_group(hashed, _STRATUM, ["ticket"], sample_size, "draw")
    weight_expr = f"stratum_rows / least(stratum_rows, {sample_size}) AS weight"
    return sampled.join(stratum_counts, _STRATUM).selectExpr(
        "tenant_id",
        "report_date",
        "trans_number",
        "outcome",
        "ticket",
        "stratum_rows",
        weight_expr,
    )
