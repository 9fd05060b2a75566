"""Streaming hourly consumption totals per dispenser."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.times import start_of_hour
from dispense_recon.operators.totals import BOOKING_METRICS, aggregate_bookings
from dispense_recon.sources.store import TableLayout
from dispense_recon.streaming.journals import VersionJournal
from dispense_recon.streaming.live_table import Batch, LiveTable


class HourlyUnits(LiveTable):
    """Open issues and cancellations per crib and hour, using each transaction's latest version."""

    feeds = ("crib_transactions",)
    layout = TableLayout(
        "hourly_units",
        {
            "crib": "bigint",
            "hour_start": "timestamp_ntz",
            **dict.fromkeys(BOOKING_METRICS, "bigint"),
            "day": "date",
        },
        partition_by=("day",),
        sort_by=("crib", "hour_start"),
    )
    storage_columns = ("day",)

    def apply(self, batch: Batch, batch_id: int) -> None:
        """Re-aggregate the days that gain or lose a transaction, dropping hours left empty."""
        journal = VersionJournal(self.spark, self.state_folder, self.sharding)
        if days := journal.add(batch["crib_transactions"], batch_id).days:
            latest = journal.current(journal.read(days)).where("crib IS NOT NULL")
            totals = aggregate_bookings(
                latest, "crib", start_of_hour("trans_ts").alias("hour_start")
            )
            self.table.replace(totals.withColumn("day", F.to_date("hour_start")), days)


def stream_hourly_units(spark: SparkSession, source: str) -> DataFrame:
    """Replay the transactions in several batches and return the hourly totals."""
    return HourlyUnits.replayed(spark, source)
