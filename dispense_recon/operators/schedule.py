"""Scheduled daily runs and their report dates."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.ordered import first_per_group
from dispense_recon.rules import DEFAULT_RULES, Rules


def create_runs(spark: SparkSession, run_times: Iterable[datetime]) -> DataFrame:
    """Create one run per wall-clock time. The time is also the run ID, so repeats are idempotent."""
    run_ids = sorted({f"{run_time:%Y%m%d%H%M%S}" for run_time in run_times})
    run_ids_df = spark.range(1).select(F.explode(F.lit(run_ids)).alias("second"))
    return run_ids_df.selectExpr(
        "CAST(second AS BIGINT) AS run_id",
        "to_timestamp_ntz(second, 'yyyyMMddHHmmss') AS run_ts",
    )


def with_report_date(report_runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each run's `report_date`, which lags the run date to allow for late-arriving data."""
    return report_runs.selectExpr(
        "run_id", "run_ts", f"CAST(run_ts AS DATE) - {rules.lag_days} AS report_date"
    )


def get_first_runs(runs: DataFrame) -> DataFrame:
    """Return the earliest run for each report date."""
    return first_per_group(
        runs, ["report_date"], ["run_ts", "run_id"], 1, "_turn"
    ).drop("_turn")


def find_missed_days(runs: DataFrame) -> DataFrame:
    """Return the dates missing between report dates, each with the time at which runs resumed.

    All report dates are collected into a single row, whose size is bounded by the number of days.
    """
    report_dates_df = runs.groupBy("report_date").agg(
        F.min("run_ts").alias("resumed_ts")
    )
    sorted_dates_df = report_dates_df.selectExpr(
        "sort_array(collect_list(struct(*))) AS days"
    )
    adjacent_pairs_sql = (
        "inline(arrays_zip(days, slice(days, 2, size(days)))) AS (earlier, later)"
    )
    gaps_df = sorted_dates_df.selectExpr(adjacent_pairs_sql).where(
        "later.report_date > earlier.report_date + 1"
    )
    return gaps_df.selectExpr(
        "explode(sequence(earlier.report_date + 1, later.report_date - 1)) AS report_date",
        "later.resumed_ts",
    )
