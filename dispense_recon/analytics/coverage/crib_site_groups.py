"""Infer sites from employee usage patterns for comparison with the roster's crib ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.graphs import connected_components
from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.ledger import IS_ISSUE
from dispense_recon.operators.ranges import CribRangeIndex
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.sources.workspace import materialize


def crib_site_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group dispensers into sites based on shared employees."""
    recon = Reconciliation.read(spark, source)
    return group_into_sites(recon.ledger, recon.scope)


def group_into_sites(
    ledger: DataFrame, range_index: CribRangeIndex, min_issues: int = 3
) -> DataFrame:
    """Return each crib in use with its site and that site's crib and active tenant counts.

    Sites are the connected components of a graph in which two cribs are linked if the same employee
    has at least `min_issues` issues at each. Linking each of an employee's cribs to their
    lowest-numbered crib yields the same components as linking all pairs.
    """
    issues = ledger.where(f"{IS_ISSUE} AND crib IS NOT NULL")
    issue_counts = materialize(issues.groupBy("employee_id", "crib").count(), "visits")
    frequent_cribs = issue_counts.where(F.col("count") >= min_issues)
    min_cribs = frequent_cribs.groupBy("employee_id").agg(F.min("crib").alias("a"))
    edges = lookup_join(frequent_cribs, min_cribs, ["employee_id"]).selectExpr(
        "a", "crib AS b"
    )

    components = connected_components(
        issue_counts.selectExpr("crib AS node").distinct(), edges
    )
    cribs = materialize(components.withColumnRenamed("node", "crib"), "sites")
    sites = cribs.groupBy("component").agg(
        F.expr("min(crib) AS site_id"), F.expr("count(*) AS site_cribs")
    )
    tenant_counts = (
        range_index.covering(cribs)
        .groupBy("component")
        .agg(F.expr("count(DISTINCT tenant_id) AS site_tenants"))
    )
    return lookup_join(
        cribs, sites.join(tenant_counts, "component", "left"), ["component"]
    ).selectExpr(
        "crib", "site_id", "site_cribs", "coalesce(site_tenants, 0) AS site_tenants"
    )
