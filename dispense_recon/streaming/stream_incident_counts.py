"""Streaming alarm counts per incident."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.alarms import INCIDENT
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.sources.schemas import INCIDENT_KEY
from dispense_recon.sources.store import TableLayout
from dispense_recon.streaming.journals import AlarmJournal
from dispense_recon.streaming.live_table import Batch, LiveTable


class IncidentCounts(LiveTable):
    """Incidents per active tenant, with their alarm count and first and last alarm timestamps."""

    feeds = ("event_log",)
    layout = TableLayout(
        "incident_counts",
        {
            "tenant_id": "bigint",
            **INCIDENT_KEY,
            "alarms": "bigint",
            "first_ts": "timestamp_ntz",
            "last_ts": "timestamp_ntz",
        },
        partition_by=("report_date",),
        sort_by=("tenant_id",),
    )

    def apply(self, batch: Batch, batch_id: int) -> None:
        """Recompute the counts for every day on which the batch has alarms."""
        journal = AlarmJournal(self.spark, self.state_folder, self.rules, self.sharding)
        if days := journal.add(batch["event_log"], batch_id).days:
            incidents = (
                journal.read(days)
                .groupBy(*INCIDENT, "crib")
                .agg(
                    F.expr("count(*) AS alarms"),
                    F.expr("min(event_ts) AS first_ts"),
                    F.expr("max(event_ts) AS last_ts"),
                )
            )
            scope = Reconciliation(self.tables.reopened()).scope
            self.table.replace(scope.covering(incidents), days)


def stream_incident_counts(spark: SparkSession, source: str) -> DataFrame:
    """Replay the event log in several batches and return the incident counts."""
    return IncidentCounts.replayed(spark, source)
