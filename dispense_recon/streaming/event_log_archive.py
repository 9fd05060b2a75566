"""Archive the event log partitioned by day, so a daily report scans only that day's log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.alarms import is_accepted_alarm, with_alarm_fields
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.sources.schemas import EVENT_LOG
from dispense_recon.sources.store import TableLayout
from dispense_recon.sources.tables import LOG_DATE, SourceTables
from dispense_recon.sources.workspace import Folder
from dispense_recon.streaming.journals import Journal
from dispense_recon.streaming.live_table import Batch, LiveTable

log = logging.getLogger(__name__)


class LogArchive(LiveTable):
    """Raw event log rows partitioned by event date, including late rows and implausible dates.

    Rows without a timestamp go to the null partition, and duplicate rows are preserved. Each load
    adds one folder to every partition it has rows for. A load with exactly the same rows as an
    earlier one is treated as a redelivery and skipped.
    """

    feeds = ("event_log",)
    # Store the date as a string: a faulty clock can produce a year outside Python's date range.
    layout = TableLayout(
        "log_archive",
        {**EVENT_LOG, LOG_DATE: "string"},
        partition_by=(LOG_DATE,),
        sort_by=("program_name", "event_ts", "received_ts"),
    )

    def apply(self, batch: Batch, batch_id: int) -> None:
        """Append the batch's rows, unless another batch has already archived the same load."""
        events = batch["event_log"]
        load_hashes = Folder(self.spark, f"{self.state_folder}/loads")
        if (
            first_id := load_hashes.note_once(_content_hash(events), str(batch_id))
        ) != str(batch_id):
            log.warning(
                "batch %d has the rows of batch %s, and is passed over",
                batch_id,
                first_id,
            )
            return
        dated_events = events.withColumn(LOG_DATE, F.to_date("event_ts").cast("string"))
        _journal(self.spark, self.output).add(dated_events, batch_id)

    def read(self) -> DataFrame:
        """Return all archived rows with their `log_date`."""
        archive = _journal(self.spark, self.output).read()
        return archive.select(*EVENT_LOG, F.col(LOG_DATE).cast("date"))


def with_archived_log(tables: SourceTables, output: str) -> SourceTables:
    """Return the source tables with the event log read from the archive in `output`."""
    return tables.with_filed_log(_journal(tables.spark, output))


def compute_control_totals(
    archive: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute control totals per `log_date`, for reconciliation against the sender's totals."""
    distinct_rows = archive.groupBy(LOG_DATE, *EVENT_LOG).agg(
        F.count("*").alias("copies")
    )
    parsed = with_alarm_fields(distinct_rows, rules).withColumn(
        "is_alarm", is_accepted_alarm(rules)
    )
    return parsed.groupBy(LOG_DATE).agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("count(*) AS distinct_rows"),
        F.expr("sum(IF(is_alarm, copies, 0)) AS alarms"),
        F.expr("sum(IF(is_alarm, copies * length(message), 0)) AS message_chars"),
        F.expr("min(received_ts) AS first_received_ts"),
        F.expr("max(received_ts) AS last_received_ts"),
    )


def event_log_archive(spark: SparkSession, source: str) -> DataFrame:
    """Replay the event log into the archive in several loads and return daily control totals."""
    return compute_control_totals(LogArchive.replayed(spark, source))


def _journal(spark: SparkSession, output: str) -> Journal:
    return Journal(spark, output, LogArchive.layout)


def _content_hash(df: DataFrame) -> str:
    """Return a hash of a load's rows that is independent of row order and file layout."""
    hash_inputs = [*EVENT_LOG, *map(F.isnull, EVENT_LOG)]
    checksums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28)"))
        for seed in (0, 1)
    )
    return df.select(F.concat_ws("x", F.count("*"), *checksums)).first()[0]
