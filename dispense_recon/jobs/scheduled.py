"""The daily job: each scheduled run reports one past day to every active tenant."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.jobs.attachments import write_report_attachments
from dispense_recon.jobs.quarantine import run_with_quarantine
from dispense_recon.jobs.run_tables import (
    FINISHED_RUNS,
    RUN_ATTACHMENTS,
    RUN_COUNTERS,
    RUN_DETAILS,
    RUN_OUTBOX,
    RUN_TOTALS,
)
from dispense_recon.operators.matching import balance_from_report
from dispense_recon.operators.notifications import compose_notifications, find_template
from dispense_recon.operators.schedule import with_report_date
from dispense_recon.operators.totals import aggregate_counters, aggregate_outcomes
from dispense_recon.plans.variants import PointInTimeReconciliation
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.session import run_concurrently
from dispense_recon.sources.schemas import DATABASE_TABLES, TRANSACTION_DETAIL
from dispense_recon.sources.store import TableLayout
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)


def run_scheduled(
    tables: SourceTables,
    output: str,
    runs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    attachments: bool = False,
    runs_per_step: int = 50,
) -> DataFrame:
    """Execute the unfinished runs and return the totals of all given runs.

    A run sees only the rows received by its `run_ts`, so backfilling it gives the same result.
    Runs are processed oldest first, in batches that share one query plan. After an interruption,
    the job resumes from the incomplete batch.

    Args:
        runs: The scheduled runs, with `run_id` and `run_ts`.
        attachments: Also write each email's CSV attachment, and the attachment manifest.
    """
    spark = tables.checked(*DATABASE_TABLES, "tenants", "mail_templates").spark
    runs = with_report_date(runs, rules)
    finished = FINISHED_RUNS.at(spark, output)
    while True:
        unfinished = runs.join(finished.read(), "run_id", "left_anti").orderBy(
            "run_ts", "run_id"
        )
        run_ids = [run.run_id for run in unfinished.take(runs_per_step)]
        if not run_ids:
            return RUN_TOTALS.at(spark, output).read().join(runs, "run_id", "left_semi")
        batch = runs.where(F.col("run_id").isin(run_ids))
        _execute_runs(PointInTimeReconciliation(tables, batch, rules), run_ids, output)
        if attachments:
            write_report_attachments(spark, output, run_ids)
        finished.append(batch)
        log.info("finished the runs %s", run_ids)


def read_finished_runs(
    spark: SparkSession, output: str, table: TableLayout
) -> DataFrame:
    """Read a run table, filtered to finished runs, whose rows are final."""
    finished = FINISHED_RUNS.at(spark, output).read()
    return table.at(spark, output).read().join(finished, "run_id", "left_semi")


def read_run_outbox(spark: SparkSession, output: str) -> DataFrame:
    """Read the emails of the finished runs."""
    return read_finished_runs(spark, output, RUN_OUTBOX)


def _execute_runs(
    recon: PointInTimeReconciliation, run_ids: list[int], output: str
) -> None:
    """Match the transactions once, and derive the downstream tables from the stored details."""
    spark = recon.tables.spark
    tenant_runs = recon.for_each_tenant(recon.runs.select("run_id", "report_date"))

    def write_table(layout: TableLayout, df: DataFrame) -> None:
        layout.at(spark, output).replace(df, run_ids)

    def read_table(layout: TableLayout) -> DataFrame:
        return layout.at(spark, output).read(run_ids)

    def write_totals_and_outbox() -> None:
        write_table(
            RUN_TOTALS, aggregate_outcomes(read_table(RUN_DETAILS), tenant_runs)
        )
        template = find_template(recon.tables["mail_templates"])
        write_table(
            RUN_OUTBOX,
            compose_notifications(read_table(RUN_TOTALS), recon.tenants, template),
        )

    def write_counters() -> None:
        incidents = recon.scope.covering(recon.incidents, "alarm_crib")
        key_columns = ("tenant_id", *recon.incident_key)
        balance = balance_from_report(incidents, read_table(RUN_DETAILS), key_columns)
        write_table(RUN_COUNTERS, aggregate_counters(balance, tenant_runs))

    def write_run_tables() -> None:
        write_table(RUN_DETAILS, recon.report(*TRANSACTION_DETAIL, "crib_bin"))
        run_concurrently(spark, write_totals_and_outbox, write_counters)

    run_with_quarantine(recon, output, write_run_tables)


def scheduled_report_run(spark: SparkSession, source: str) -> DataFrame:
    """Return the report totals for each scheduled run and active tenant."""
    return _run_all_and_read(spark, source, RUN_TOTALS)


def scheduled_run_counters(spark: SparkSession, source: str) -> DataFrame:
    """Return the matching counters for each scheduled run and active tenant."""
    return _run_all_and_read(spark, source, RUN_COUNTERS)


def sink_outbox(spark: SparkSession, source: str) -> DataFrame:
    """Return the emails that each scheduled run queued for the mailer."""
    return _run_all_and_read(spark, source, RUN_OUTBOX)


def run_attachment_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Return the manifest describing the attachment of each email in each run."""
    return _run_all_and_read(spark, source, RUN_ATTACHMENTS).drop(
        "file_bytes", "file_sha256"
    )


def _run_all_and_read(
    spark: SparkSession, source: str, table: TableLayout
) -> DataFrame:
    tables = SourceTables(spark, source)
    output = new_scratch_path(spark, "scheduled")
    run_scheduled(
        tables, output, tables["report_runs"], attachments=table is RUN_ATTACHMENTS
    )
    return read_finished_runs(spark, output, table)
