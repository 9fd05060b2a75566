"""Rank each tenant's most consumed items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import (
    DELIVERED,
    IS_DELIVERED,
    sum_outcome_quantities,
)
from dispense_recon.operators.ordered import first_per_group
from dispense_recon.plans.reconciliation import Reconciliation


def top_items_per_tenant(spark: SparkSession, source: str) -> DataFrame:
    """Return each tenant's ten most consumed items across all days."""
    return rank_items(Reconciliation.read(spark, source).report("item", "quantity"))


def rank_items(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each tenant's `top_n` items by units delivered, with their share of its total."""
    item_totals = (
        report.where(IS_DELIVERED)
        .groupBy("tenant_id", "item")
        .agg(*sum_outcome_quantities(DELIVERED))
        .where("delivered_qty > 0")
    )
    tenant_totals = item_totals.groupBy("tenant_id").agg(
        F.sum("delivered_qty").alias("total")
    )
    order_by = [F.desc("delivered_qty"), "item"]
    top_items = first_per_group(
        item_totals, ["tenant_id"], order_by, top_n, "item_rank"
    )
    running_total = (
        "sum(delivered_qty) OVER (PARTITION BY tenant_id ORDER BY item_rank)"
    )
    return top_items.join(tenant_totals, "tenant_id").selectExpr(
        "tenant_id",
        "item_rank",
        "item",
        "delivered_qty",
        "delivered_qty / total AS item_share",
        f"{running_total} / total AS cumulative_share",
    )
