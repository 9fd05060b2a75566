"""Transaction audit history (SCD Type 2) with change tracking and point-in-time queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.times import timestamp_ntz_literal
from dispense_recon.operators.versions import (
    CONTENT_COLUMNS,
    distinct_versions,
    with_validity_periods,
)
from dispense_recon.sources.schemas import CRIB_TRANSACTIONS
from dispense_recon.sources.store import TableLayout
from dispense_recon.streaming.journals import Journal
from dispense_recon.streaming.live_table import Batch, LiveTable

_LOADS_LAYOUT = TableLayout(
    "loads", {**CRIB_TRANSACTIONS, "block": "bigint"}, ("block",), ("trans_number",)
)


class TransactionHistory(LiveTable):
    """One row per transaction version, with its validity period and the columns it changed.

    A load reads and recomputes only the blocks containing its transaction numbers. A late-arriving
    version is therefore inserted in order, and both adjacent versions are corrected.
    """

    feeds = ("crib_transactions",)
    layout = TableLayout(
        "transaction_history",
        {
            "trans_number": "bigint",
            "version_seq": "bigint",
            "valid_from": "timestamp_ntz",
            "valid_to": "timestamp_ntz",
            **{name: CRIB_TRANSACTIONS[name] for name in CONTENT_COLUMNS},
            "changed_columns": "array<string>",
            "block": "bigint",
        },
        partition_by=("block",),
        sort_by=("trans_number", "valid_from"),
    )
    storage_columns = ("block",)

    def apply(self, batch: Batch, batch_id: int) -> None:
        """Insert the batch's versions, closing or splitting the validity periods they fall in."""
        versions = batch["crib_transactions"].select("*", self.sharding.block())
        journal = Journal(
            self.spark, self.state_folder, _LOADS_LAYOUT, distinct_versions
        )
        if blocks := journal.add(versions, batch_id):
            journal.derive(self.table, blocks, self._periods)

    def _periods(
        self, versions: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrame:
        periods = with_validity_periods(versions, partition_columns)
        return (
            periods if partition_columns else periods.select("*", self.sharding.block())
        )


def transactions_as_of(spark: SparkSession, output: str, as_of: datetime) -> DataFrame:
    """Return the transactions as of a wall-clock time, from the history table in `output`.

    The schema matches the source table, so the result can replace it in any job.
    """
    history = TransactionHistory.layout.at(spark, output).read()
    as_of_ts = timestamp_ntz_literal(as_of)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_ts)
    snapshot = history.where((F.col("valid_from") <= as_of_ts) & not_expired)
    return snapshot.withColumnRenamed("valid_from", "received_ts").select(
        *CRIB_TRANSACTIONS
    )


def transaction_history(spark: SparkSession, source: str) -> DataFrame:
    """Replay the transactions in several loads and return the full version history."""
    return TransactionHistory.replayed(spark, source)
