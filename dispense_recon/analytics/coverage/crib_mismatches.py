"""Find transactions with inconsistent dispenser (crib) identifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.cribs import crib_number
from dispense_recon.operators.joins import with_match_flag
from dispense_recon.operators.ledger import IS_CANCELLATION, IS_ISSUE
from dispense_recon.operators.ranges import CribRangeIndex
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.sources.workspace import materialize


def crib_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Return transactions whose inconsistent crib numbers could route them to the wrong tenant."""
    recon = Reconciliation.read(spark, source)
    return find_mismatches(recon.ledger, recon.scope)


def find_mismatches(ledger: DataFrame, range_index: CribRangeIndex) -> DataFrame:
    """Return issues and cancellations whose `crib`, `station_crib` and `named_crib` disagree.

    `named_crib` is parsed from the bin name. `changes_tenant` is true if any active tenant covers
    exactly one of `crib` and `named_crib`.
    """
    inconsistent_rows = (
        ledger.where(f"{IS_ISSUE} OR {IS_CANCELLATION}")
        .withColumn("named_crib", crib_number("crib_bin"))
        .where("(crib = station_crib AND crib = named_crib) IS NOT TRUE")
        .select(
            "trans_number", "crib_bin", "crib", "station_crib", "named_crib", "units"
        )
    )
    mismatches = materialize(inconsistent_rows, "mismatches").withColumn(
        "cribs", F.struct("crib", "named_crib")
    )
    symmetric_pairs = (
        mismatches.select("cribs")
        .distinct()
        .selectExpr(
            "cribs",
            "stack(2, cribs.crib, cribs.named_crib, cribs.named_crib, cribs.crib) AS (crib, other)",
        )
    )
    partially_covered_pairs = range_index.covering(symmetric_pairs).where(
        "(other BETWEEN first_crib AND last_crib) IS NOT TRUE"
    )
    return with_match_flag(
        mismatches, partially_covered_pairs, ["cribs"], "changes_tenant"
    ).drop("cribs")
