"""Detect jammed bins from bursts of alarms."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.days import Days
from dispense_recon.operators.bursts import find_alarm_bursts, find_burst_spans
from dispense_recon.sources.store import TableLayout
from dispense_recon.streaming.journals import AlarmJournal
from dispense_recon.streaming.live_table import Batch, LiveTable


class JamBursts(LiveTable):
    """Per-bin sessions of at least `min_alarms` alarms with gap `pause`, including open ones."""

    feeds = ("event_log",)
    layout = TableLayout(
        "jam_bursts",
        {
            "crib_bin": "string",
            "start_ts": "timestamp_ntz",
            "end_ts": "timestamp_ntz",
            "alarms": "bigint",
            "employees_hit": "bigint",
            "start_date": "date",
        },
        partition_by=("start_date",),
        sort_by=("crib_bin", "start_ts"),
    )
    storage_columns = ("start_date",)
    pause = timedelta(minutes=30)
    min_alarms = 3

    def apply(self, batch: Batch, batch_id: int) -> None:
        """Recompute the bursts that the batch's alarms start, extend or merge."""
        journal = AlarmJournal(self.spark, self.state_folder, self.rules, self.sharding)
        if affected_days := journal.add(batch["event_log"], batch_id).days:
            start_days, required_days = self._reach(journal, affected_days)
            is_jam = F.col("alarms") >= self.min_alarms
            bursts = find_alarm_bursts(journal.read(required_days), self.pause, is_jam)
            dated_bursts = bursts.withColumn("start_date", F.to_date("start_ts"))
            self.table.replace(
                dated_bursts.where(start_days.has_date("start_date")), start_days
            )

    def _reach(self, journal: AlarmJournal, affected_days: Days) -> tuple[Days, Days]:
        """Return the start days whose bursts may have changed and the days needed to compute them.

        A burst can span any number of days. The scanned range around the affected days is expanded
        until each of these bursts has a one-day margin at both ends, so none is truncated.
        """
        margin = 3
        while True:
            scanned_days = affected_days.widened(margin, margin)
            spans = (
                find_burst_spans(journal.read(scanned_days), self.pause)
                .select(F.to_date("start_ts"), F.to_date("end_ts"))
                .distinct()
                .collect()
            )
            # A burst that used to start just after an affected day may now start on that day.
            start_days = affected_days.widened(0, 1) | Days.of(
                start for start, end in spans if affected_days.meets(start, end)
            )
            burst_days = Days.spanning(
                (start, end) for start, end in spans if start in start_days
            )
            required_days = (start_days | burst_days).widened(1, 1)
            if required_days <= scanned_days:
                return start_days, required_days
            margin *= 4


def stream_jam_bursts(spark: SparkSession, source: str) -> DataFrame:
    """Replay the event log in several batches and return the jam bursts."""
    return JamBursts.replayed(spark, source)
