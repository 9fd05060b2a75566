"""Queries on the three inputs to matching: alarms, the ledger and tenant cribs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.ledger import with_filled_attributes
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.sources.schemas import LEDGER


def alarm_extract(
    spark: SparkSession, source: str, program_name: str = DEFAULT_RULES.program_name
) -> DataFrame:
    """Extract no-drop alarms from the log, with the employee, bin and crib that they reference."""
    return Reconciliation.read(spark, source, Rules(program_name=program_name)).alarms


def ledger_build(spark: SparkSession, source: str) -> DataFrame:
    """Build the ledger used by all reports: current transactions with employee and station data."""
    return with_filled_attributes(Reconciliation.read(spark, source).ledger).selectExpr(
        *LEDGER
    )


def tenant_crib_scope(spark: SparkSession, source: str) -> DataFrame:
    """Return each crib in an active tenant's range, with its counts of bins and covering tenants."""
    recon = Reconciliation.read(spark, source)
    tenant_cribs_df = recon.tenant_cribs()
    bin_counts_df = (
        recon.tables["stations"]
        .groupBy("crib")
        .agg(F.countDistinct("crib_bin").alias("bins"))
    )
    crib_stats_df = (
        tenant_cribs_df.groupBy("crib").count().join(bin_counts_df, "crib", "left")
    )
    # Force a sort-merge join: Spark sizes the expanded ranges from the roster and would always broadcast them.
    return lookup_join(
        tenant_cribs_df, crib_stats_df.hint("merge"), ["crib"]
    ).selectExpr(
        "tenant_id", "crib", "coalesce(bins, 0) AS bins", "count AS covering_tenants"
    )
