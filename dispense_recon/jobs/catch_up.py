"""Backfill the report for days that the daily job missed during an outage."""

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.days import Days
from dispense_recon.jobs.report import read_report, run_report
from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.schedule import find_missed_days
from dispense_recon.operators.totals import aggregate_outcomes
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import new_scratch_path


def run_catch_up(
    tables: SourceTables, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backfill missed days in the report table and return each active tenant's totals for them.

    Other days are left unchanged. The job is idempotent: a rerun writes the same rows.
    """
    recon = Reconciliation(tables.checked("report_runs"), rules)
    missed_days_df = find_missed_days(recon.runs)
    days = Days.found_in(missed_days_df, "report_date")
    if days:
        run_report(tables, output_dir, days, rules)
    report_df = lookup_join(
        read_report(tables.spark, output_dir, days), missed_days_df, ["report_date"]
    )
    return aggregate_outcomes(report_df, recon.for_each_tenant(missed_days_df))


def missed_run_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the totals for days that no run covered, with the time at which runs resumed."""
    return run_catch_up(
        SourceTables(spark, source_dir), new_scratch_path(spark, "catch-up")
    )
