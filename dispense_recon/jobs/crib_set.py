"""On-demand reporting and alarm matching for a set of cribs on one day, without the roster."""

import hashlib
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.crib_sets import Cribs, CribSet
from dispense_recon.functions.outcomes import sum_outcome_quantities, units
from dispense_recon.jobs.quarantine import quarantine_alarms
from dispense_recon.operators.totals import COUNTERS
from dispense_recon.plans.variants import CribSetReconciliation
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.sources.schemas import DATABASE_TABLES, TRANSACTION_DETAIL
from dispense_recon.sources.store import TableLayout
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import new_scratch_path

CRIB_SET_TABLE = TableLayout(
    "crib_reports",
    {**TRANSACTION_DETAIL, "outcome": "string", "report_date": "date"},
    partition_by=("report_date",),
    sort_by=("trans_number",),
)


class CribSetReport(NamedTuple):
    """The labelled transactions and a single-row DataFrame of the four outcome totals."""

    detail: DataFrame
    totals: DataFrame


class CribSetMatching(NamedTuple):
    """The issue transactions to cancel and a single-row DataFrame of the five counters."""

    no_drops: DataFrame
    counters: DataFrame


def run_crib_set_report(
    tables: SourceTables,
    output_dir: str,
    cribs: Cribs,
    day: date,
    rules: Rules = DEFAULT_RULES,
) -> CribSetReport:
    """Write one day's report for a crib or a set such as `"1-12,40"`. Each set has its own table."""
    recon = CribSetReconciliation(tables.checked(*DATABASE_TABLES), cribs, day, rules)
    table_name = f"{CRIB_SET_TABLE.name}/cribs={_get_folder_name(recon.cribs)}"
    table = replace(CRIB_SET_TABLE, name=table_name).at(tables.spark, output_dir)
    table.replace(recon.report(), recon.days)
    detail_df = table.read(recon.days).drop("report_date")
    return CribSetReport(detail_df, detail_df.agg(*sum_outcome_quantities()))


def match_crib_set(
    tables: SourceTables,
    output_dir: str,
    cribs: Cribs,
    day: date,
    rules: Rules = DEFAULT_RULES,
) -> CribSetMatching:
    """Match one day's alarms for the given cribs without building the report.

    The crib filter applies only to alarms; matching issue transactions may be recorded at any crib.
    The day's unparseable alarms are quarantined under `output_dir`, and nothing else is written.
    """
    recon = CribSetReconciliation(tables.checked(*DATABASE_TABLES), cribs, day, rules)
    quarantine_alarms(
        tables.log(recon.days, untimed=True), output_dir, recon.days, rules
    )
    sum_exprs = (f"coalesce(sum({counter}), 0) AS {counter}" for counter in COUNTERS)
    no_drops_df = recon.no_drops().drop("tenant_id", "report_date")
    return CribSetMatching(no_drops_df, recon.balance().selectExpr(*sum_exprs))


def crib_set_no_drops(
    spark: SparkSession,
    source_dir: str,
    cribs: Cribs = "1-12",
    day: date = date(2024, 3, 12),
) -> DataFrame:
    """Return the no-drop issues pending cancellation for the given cribs and day."""
    output_dir = new_scratch_path(spark, "crib-set")
    return match_crib_set(
        SourceTables(spark, source_dir), output_dir, cribs, day
    ).no_drops


def crib_set_report(
    spark: SparkSession,
    source_dir: str,
    cribs: Cribs = "1-12",
    day: date = date(2024, 3, 12),
) -> DataFrame:
    """Return the labelled transactions for the given cribs and day, each with its outcome total."""
    output_dir = new_scratch_path(spark, "crib-set")
    detail_df = run_crib_set_report(
        SourceTables(spark, source_dir), output_dir, cribs, day
    ).detail
    totals_df = detail_df.groupBy("outcome").agg(F.sum(units()).alias("outcome_qty"))
    return detail_df.join(F.broadcast(totals_df), "outcome").select(
        *detail_df.columns, "outcome_qty"
    )


def _get_folder_name(cribs: CribSet) -> str:
    """Return the crib set's string form or its SHA-256 digest, whichever is shorter."""
    return min(str(cribs), hashlib.sha256(str(cribs).encode()).hexdigest(), key=len)
