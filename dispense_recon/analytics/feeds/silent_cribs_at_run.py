"""Dispensers with no recent uploads at the time of a report run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.versions import get_original_versions
from dispense_recon.plans.reconciliation import Reconciliation


def silent_cribs_at_run(spark: SparkSession, source: str) -> DataFrame:
    """List each run's cribs with no upload since the report date ended, with late-arrival counts."""
    return find_silent_cribs(Reconciliation.read(spark, source))


def find_silent_cribs(recon: Reconciliation) -> DataFrame:
    """Return one row per run, silent crib and active tenant that covers the crib.

    An upload is the first version of a transaction. A crib is silent for a run if its last upload
    as of that run arrived before the report date ended. `next_heard_ts` and `missed_transactions`
    (the report date's transactions that arrived after the run) are only known retrospectively.

    A run starts at least a day after its report date ends, so these upload gaps always span
    midnight. Uploads can therefore be aggregated to one row per crib and day before sorting.
    """
    if recon.rules.lag_days < 2:
        raise ValueError(
            "a run needs a lag of two days to tell silence from a quiet night"
        )
    start_date_sql, end_date_sql = (
        f"DATE'{bound}'" for bound in recon.scheduled_days.ends
    )
    uploads = get_original_versions(recon.tables["crib_transactions"]).where(
        "crib IS NOT NULL"
    )
    upload_gaps = (
        uploads.groupBy("crib", F.to_date("received_ts").alias("day"))
        .agg(
            F.min("received_ts").alias("first_ts"),
            F.max("received_ts").alias("last_heard_ts"),
        )
        .selectExpr(
            "*", "lead(first_ts) OVER (PARTITION BY crib ORDER BY day) AS next_heard_ts"
        )
        .selectExpr(
            "*",
            f"greatest(day, {start_date_sql}) AS since",
            f"least(CAST(next_heard_ts AS DATE) - {recon.rules.lag_days}, {end_date_sql}) AS until",
        )
        .selectExpr(
            "*",
            "explode(IF(since <= until, sequence(since, until), NULL)) AS report_date",
        )
    )
    silent_cribs = lookup_join(upload_gaps, recon.runs, ["report_date"])
    silent_cribs = silent_cribs.where("next_heard_ts IS NULL OR run_ts < next_heard_ts")
    # For a silent crib, any upload received after the report date also arrived after the run.
    late_counts = (
        uploads.where("CAST(received_ts AS DATE) > CAST(trans_ts AS DATE)")
        .groupBy("crib", F.to_date("trans_ts").alias("report_date"))
        .count()
    )
    return recon.scope.covering(
        silent_cribs.join(late_counts, ["crib", "report_date"], "left")
    ).selectExpr(
        "run_id",
        "tenant_id",
        "crib",
        "report_date",
        "last_heard_ts",
        "next_heard_ts",
        "coalesce(count, 0) AS missed_transactions",
    )
