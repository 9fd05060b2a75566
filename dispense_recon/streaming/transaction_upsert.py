"""Upsert transaction versions into a table of current transactions."""

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.operators.versions import current_versions
from dispense_recon.sources.schemas import CRIB_TRANSACTIONS
from dispense_recon.sources.store import TableLayout
from dispense_recon.streaming.journals import Journal
from dispense_recon.streaming.live_table import Batch, LiveTable


class CurrentTransactions(LiveTable):
    """The latest version of each transaction, regardless of load order.

    The table is partitioned by block of transaction numbers because a transaction's block, unlike
    its day, never changes. Numbers are assigned on arrival, so a load reads and rewrites only the
    newest blocks and those it corrects. For a large fleet, set `numbers_per_block` to a few files'
    worth of rows; it cannot be changed once the table exists.
    """

    feeds = ("crib_transactions",)
    layout = TableLayout(
        "current_transactions",
        {**CRIB_TRANSACTIONS, "block": "bigint"},
        partition_by=("block",),
        sort_by=("trans_number",),
    )
    storage_columns = ("block",)

    def apply(self, batch: Batch, batch_id: int) -> None:
        """Upsert the batch: insert new transactions and replace superseded versions."""
        versions = batch["crib_transactions"].select("*", self.sharding.block())
        journal = Journal(self.spark, self.state_folder, self.layout, current_versions)
        if blocks := journal.add(versions, batch_id):
            journal.derive(self.table, blocks, current_versions)


def transaction_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert all versions in several loads and return the current transactions."""
    return CurrentTransactions.replayed(spark, source)
