"""Alerts for incidents that were not cancelled before their deadline."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.days import Days
from dispense_recon.operators.alarms import INCIDENT, count_incidents
from dispense_recon.operators.ledger import IS_CANCELLATION
from dispense_recon.operators.matching import eligible_report_dates
from dispense_recon.session import run_concurrently
from dispense_recon.sources.schemas import INCIDENT_KEY
from dispense_recon.sources.store import TableLayout
from dispense_recon.streaming.journals import AlarmJournal, Journal
from dispense_recon.streaming.live_table import Batch, LiveTable

# Incident keys that a cancellation would match, whether or not the incident exists.
_CANCELLED_LAYOUT = TableLayout(
    "answered", INCIDENT_KEY, ("report_date",), ("crib_bin",)
)
# The watermark after each batch: the latest report date whose deadline has passed.
_WATERMARK_LAYOUT = TableLayout(
    "clock", {"last_due": "date", "batch_id": "bigint"}, ("batch_id",), ("last_due",)
)


class UncancelledAlarms(LiveTable):
    """Incidents past their deadline with no matching cancellation in any transaction version.

    The deadline is the end of the cancellation horizon. The current time is the latest
    `received_ts` in either feed rather than the system clock, so replays produce the same alerts.
    """

    feeds = ("event_log", "crib_transactions")
    layout = TableLayout(
        "uncancelled_alarms",
        {**INCIDENT_KEY, "alarms": "bigint", "deadline_ts": "timestamp_ntz"},
        partition_by=("report_date",),
        sort_by=("crib_bin",),
    )

    def apply(self, batch: Batch, batch_id: int) -> None:
        """Emit alerts for overdue incidents and retract those whose cancellation arrived late."""
        alarm_journal = AlarmJournal(
            self.spark, self.state_folder, self.rules, self.sharding
        )
        cancelled_journal = Journal(self.spark, self.state_folder, _CANCELLED_LAYOUT)
        cancelled_keys = (
            batch["crib_transactions"]
            .where(IS_CANCELLATION)
            .select(
                F.explode(eligible_report_dates(self.rules)), "issued_to", "crib_bin"
            )
            .toDF(*INCIDENT)
            .where(f"report_date >= DATE'{date.min}'")
        )
        alarm_days, cancelled_days, (previous_watermark, watermark) = run_concurrently(
            self.spark,
            lambda: alarm_journal.add(batch["event_log"], batch_id).days,
            lambda: Days.of(
                cancelled_journal.add(cancelled_keys.dropna().distinct(), batch_id)
            ),
            lambda: self._advance_clock(batch, batch_id),
        )
        days = alarm_days | cancelled_days
        if previous_watermark < watermark:
            days |= Days.between(previous_watermark + timedelta(days=1), watermark)

        overdue = count_incidents(
            alarm_journal.read(days).where(f"report_date <= DATE'{watermark}'")
        )
        deadline = (
            f"CAST(report_date AS TIMESTAMP_NTZ) + {self._horizon} AS deadline_ts"
        )
        alerts = overdue.join(cancelled_journal.read(days), list(INCIDENT), "left_anti")
        self.table.replace(alerts.selectExpr("*", deadline), days)

    def _advance_clock(self, batch: Batch, batch_id: int) -> tuple[date, date]:
        """Advance the watermark and return its values before and after this batch."""
        watermarks = _WATERMARK_LAYOUT.at(self.spark, self.state_folder)
        previous_row = watermarks.read([batch_id - 1]).first()
        previous = previous_row.last_due if previous_row else date.min
        events, transactions = (
            batch[feed].select("received_ts") for feed in self.feeds
        )
        watermark_expr = f"CAST(max(received_ts) - {self._horizon} AS DATE)"
        current = max(
            previous,
            events.union(transactions).selectExpr(watermark_expr).first()[0]
            or previous,
        )
        watermarks.write(
            self.spark.sql(
                f"SELECT DATE'{current}' AS last_due, {batch_id} AS batch_id"
            )
        )
        return previous, current

    @property
    def _horizon(self) -> str:
        return f"INTERVAL {self.rules.cancel_horizon_hours} HOURS"


def stream_uncancelled_alarms(spark: SparkSession, source: str) -> DataFrame:
    """Replay the event log and transactions in several batches and return the active alerts."""
    return UncancelledAlarms.replayed(spark, source)
