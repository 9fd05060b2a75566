"""Find dispensers whose activity is not reported to any tenant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.ledger import IS_CANCELLATION, IS_ISSUE
from dispense_recon.operators.ranges import CribRangeIndex
from dispense_recon.operators.roster import filter_by_state
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.sources.workspace import materialize


def uncovered_crib_activity(spark: SparkSession, source: str) -> DataFrame:
    """Return dispensers that are in use but outside every active tenant's range."""
    recon = Reconciliation.read(spark, source)
    return find_uncovered_cribs(recon.ledger, recon.alarms, recon.roster)


def find_uncovered_cribs(
    ledger: DataFrame, alarms: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return cribs in use that no active tenant covers, with activity metrics and the reason."""
    movements = ledger.where(f"{IS_ISSUE} OR {IS_CANCELLATION}")
    crib_stats = (
        movements.selectExpr("crib", "trans_ts AS ts", "trans_type")
        .unionByName(
            alarms.selectExpr("crib", "event_ts AS ts"), allowMissingColumns=True
        )
        .where("crib IS NOT NULL")
        .groupBy("crib")
        .agg(
            F.expr(f"count_if({IS_ISSUE}) AS issues"),
            F.expr(f"count_if({IS_CANCELLATION}) AS cancellations"),
            F.expr("count_if(trans_type IS NULL) AS alarms"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
    )
    activity = materialize(crib_stats, "crib-activity")
    tenants = filter_by_state(roster, "active", "inactive")
    coverage = (
        CribRangeIndex(tenants.select("first_crib", "last_crib", "roster_state"))
        .covering(activity)
        .groupBy("crib")
        .agg(F.expr("bool_or(roster_state = 'active') AS reported"))
    )
    return (
        activity.join(coverage, "crib", "left")
        .where("reported IS NOT TRUE")
        .selectExpr(
            "crib",
            "IF(reported IS NULL, 'no_tenant', 'inactive_tenant') AS reason",
            "* EXCEPT (crib, reported)",
        )
    )
