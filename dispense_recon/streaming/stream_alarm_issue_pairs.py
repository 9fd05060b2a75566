"""Pair alarms with issues on arrival, so staff can cancel without waiting for the report."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.days import Days
from dispense_recon.functions.times import interval_literal, time_bucket
from dispense_recon.operators.alarms import EMPLOYEE_BIN_KEY
from dispense_recon.operators.ledger import IS_ISSUE
from dispense_recon.session import run_concurrently
from dispense_recon.sources.store import TableLayout
from dispense_recon.streaming.journals import AlarmJournal, Journal
from dispense_recon.streaming.live_table import Batch, LiveTable

_ISSUE_SCHEMA = {
    "trans_number": "bigint",
    "employee_id": "string",
    "crib_bin": "string",
    "trans_ts": "timestamp_ntz",
}
_ISSUES_LAYOUT = TableLayout(
    "issues", {**_ISSUE_SCHEMA, "day": "date"}, ("day",), ("trans_ts",)
)


class AlarmIssuePairs(LiveTable):
    """Alarms joined to issues (any version) for the same employee and bin up to `window` earlier.

    The table is append-only. A pair is written by the batch that delivers the later of its two
    sides, so consumers can read incrementally by `batch_id` partition.
    """

    feeds = ("event_log", "crib_transactions")
    layout = TableLayout(
        "alarm_issue_pairs",
        {**_ISSUE_SCHEMA, "event_ts": "timestamp_ntz", "batch_id": "bigint"},
        partition_by=("batch_id",),
        sort_by=("event_ts",),
    )
    storage_columns = ("batch_id",)
    window = timedelta(minutes=2)

    def apply(self, batch: Batch, batch_id: int) -> None:
        """Append the pairs whose alarm or issue first appears in this batch."""
        alarm_journal = AlarmJournal(
            self.spark, self.state_folder, self.rules, self.sharding
        )
        issue_journal = Journal(self.spark, self.state_folder, _ISSUES_LAYOUT)
        new_issues = (
            batch["crib_transactions"]
            .where(IS_ISSUE)
            .selectExpr(
                "*", "issued_to AS employee_id", "CAST(trans_ts AS DATE) AS day"
            )
            .dropna(subset=list(_ISSUE_SCHEMA))
        )
        alarm_days, issue_days = run_concurrently(
            self.spark,
            lambda: alarm_journal.add(batch["event_log"], batch_id).days,
            lambda: Days.of(issue_journal.add(new_issues, batch_id)),
        )
        days = (alarm_days | issue_days).widened(1, 1)
        is_new = F.expr(f"min(batch_id) = {batch_id} AS is_new")
        pairs = self._new_pairs(
            issue_journal.read(days).groupBy(*_ISSUE_SCHEMA).agg(is_new),
            alarm_journal.read(days).groupBy(*EMPLOYEE_BIN_KEY, "event_ts").agg(is_new),
        )
        self.table.write(pairs.withColumn("batch_id", F.lit(batch_id)), gather=False)

    def _new_pairs(self, issues: DataFrame, alarms: DataFrame) -> DataFrame:
        """Range join using time buckets as wide as the window, so each alarm probes only two.

        All alarms are joined to new issues, but only new alarms are also joined to old issues.
        """
        bucket = time_bucket("event_ts", self.window)
        probes = alarms.withColumn(
            "cell", F.explode(F.array(bucket, bucket - 1))
        ).withColumn(
            "is_new", F.expr("explode(IF(is_new, array(true, false), array(true)))")
        )
        bucketed_issues = issues.withColumn(
            "cell", time_bucket("trans_ts", self.window)
        )
        issue_ts = F.col("trans_ts")
        return bucketed_issues.join(
            probes, [*EMPLOYEE_BIN_KEY, "cell", "is_new"]
        ).where(
            F.col("event_ts").between(
                issue_ts, issue_ts + interval_literal(self.window)
            )
        )


def stream_alarm_issue_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Replay the event log and transactions in several batches and return the alarm-issue pairs."""
    return AlarmIssuePairs.replayed(spark, source)
