"""Sensitivity analysis of matching to the lookback window and cancellation horizon."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.alarms import INCIDENT
from dispense_recon.operators.matching import (
    aggregate_candidates,
    with_balance_counters,
)
from dispense_recon.operators.totals import aggregate_counters
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.sources.tables import SourceTables

_SINCE_MIDNIGHT = "trans_ts - CAST(report_date AS TIMESTAMP_NTZ)"


def matching_window_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Return each tenant's counters for the default, shorter and longer matching windows."""
    return sweep_windows(
        SourceTables(spark, source), lookbacks=(0, 2, 6), horizons=(24, 48, 96)
    )


def sweep_windows(
    tables: SourceTables,
    lookbacks: Sequence[int],
    horizons: Sequence[int],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Total each active tenant's counters over all days per lookback and horizon pair (in hours).

    The ledger is read and shuffled once, using the widest windows. Each narrower window only adds
    a conditional count to the same aggregation.
    """
    widest_rules = replace(
        rules, lookback_hours=max(lookbacks), cancel_horizon_hours=max(horizons)
    )
    recon = Reconciliation(tables, widest_rules)
    lookback_counts_sql = ", ".join(
        f"{hours}, count_if(role = 'evening' AND {_SINCE_MIDNIGHT} >= INTERVAL -{hours} HOURS)"
        for hours in lookbacks
    )
    horizon_counts_sql = ", ".join(
        f"{hours}, count_if(role = 'cancel' AND {_SINCE_MIDNIGHT} < INTERVAL {hours} HOURS)"
        for hours in horizons
    )
    incidents = aggregate_candidates(
        recon.incidents,
        recon.met_offers(),
        INCIDENT,
        "count_if(role = 'day') AS day_issues",
        f"map({lookback_counts_sql}) AS by_lookback",
        f"map({horizon_counts_sql}) AS by_horizon",
    )
    variants = (
        recon.scope.covering(incidents, "alarm_crib")
        .selectExpr("*", "explode(by_lookback) AS (lookback_hours, evening_issues)")
        .selectExpr("*", "explode(by_horizon) AS (horizon_hours, cancels)")
    )
    parameter_grid = (
        recon.tenants.select("tenant_id")
        .withColumn("lookback_hours", F.explode(F.lit(list(lookbacks))))
        .withColumn("horizon_hours", F.explode(F.lit(list(horizons))))
    )
    return aggregate_counters(with_balance_counters(variants), parameter_grid).drop(
        "incidents"
    )
