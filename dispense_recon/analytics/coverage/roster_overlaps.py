"""Find tenants with overlapping crib ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import units
from dispense_recon.operators.ranges import CribRangeIndex
from dispense_recon.plans.reconciliation import Reconciliation

_OVERLAP_KEY = ["tenant_a", "tenant_b", "shared_first", "shared_last"]


def roster_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Return active tenant pairs with overlapping ranges and the volume reported to both."""
    return measure_overlaps(Reconciliation.read(spark, source))


def measure_overlaps(recon: Reconciliation) -> DataFrame:
    """Return each pair of active tenants that share cribs, with rows and units reported to both.

    This avoids a self-join on report rows. A row's tenants depend only on its alarm crib and booked
    crib, so rows are pre-aggregated by that pair and only the totals are joined to the overlaps.
    """
    overlaps = _find_overlapping_tenants(recon)
    crib_pair_totals = _aggregate_by_crib_pair(recon).selectExpr(
        "*", "explode(array_distinct(array(alarm_crib, booked_crib))) AS crib"
    )
    is_first_narrower_match = (
        "crib = alarm_crib OR alarm_crib NOT BETWEEN first_crib AND last_crib"
    )
    in_wider_range = " OR ".join(
        f"{crib_col} BETWEEN wider.first_crib AND wider.last_crib"
        for crib_col in ("alarm_crib", "booked_crib")
    )
    shared_totals = (
        CribRangeIndex(overlaps)
        .covering(crib_pair_totals)
        .where(is_first_narrower_match)
        .where(in_wider_range)
    )
    return (
        shared_totals.unionByName(overlaps, allowMissingColumns=True)
        .groupBy(*_OVERLAP_KEY)
        .agg(
            F.expr("coalesce(sum(row_count), 0) AS shared_rows"),
            F.expr("coalesce(sum(qty), 0) AS shared_qty"),
        )
        .withColumnsRenamed({"shared_first": "first_crib", "shared_last": "last_crib"})
    )


def _find_overlapping_tenants(recon: Reconciliation) -> DataFrame:
    """Return one row per overlap, with the narrower tenant's bounds and the other range as `wider`.

    Two ranges overlap if and only if the one that starts later starts inside the other.
    """
    tenant_struct = (
        "struct(last_crib - first_crib AS width, first_crib, last_crib, tenant_id)"
    )
    range_starts = recon.tenants.selectExpr(
        f"{tenant_struct} AS later", "first_crib AS crib"
    )
    return (
        recon.scope.covering(range_starts)
        .where("first_crib < crib OR tenant_id < later.tenant_id")
        .selectExpr(
            "least(tenant_id, later.tenant_id) AS tenant_a",
            "greatest(tenant_id, later.tenant_id) AS tenant_b",
            "crib AS shared_first",
            "least(last_crib, later.last_crib) AS shared_last",
            f"least({tenant_struct}, later) AS narrower",
            f"greatest({tenant_struct}, later) AS wider",
        )
        .selectExpr(*_OVERLAP_KEY, "narrower.first_crib", "narrower.last_crib", "wider")
    )


def _aggregate_by_crib_pair(recon: Reconciliation) -> DataFrame:
    """Aggregate report rows and units by alarm and booked crib; a null crib takes the other's value."""
    return (
        recon.marked_offers("quantity")
        .groupBy(
            F.expr("coalesce(alarm_crib, booked_crib) AS alarm_crib"),
            F.expr("coalesce(booked_crib, alarm_crib) AS booked_crib"),
        )
        .agg(F.expr("count(*) AS row_count"), F.sum(units()).alias("qty"))
    )
