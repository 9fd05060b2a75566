"""Append-only journals of a stream's input, from which any day can be recomputed."""

from collections import defaultdict
from collections.abc import Callable, Collection, Container, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispense_recon.days import Days
from dispense_recon.operators.alarms import accepted_alarms
from dispense_recon.operators.ordered import first_per_group
from dispense_recon.operators.versions import split_repeated
from dispense_recon.rules import Rules
from dispense_recon.session import run_concurrently
from dispense_recon.sources.schemas import CRIB_TRANSACTIONS, INCIDENT_KEY
from dispense_recon.sources.store import StoredTable, TableLayout
from dispense_recon.sources.workspace import Folder, materialize
from dispense_recon.streaming.cells import CellSet, Sharding

_CELL_KEY = {"day": "date", "bucket": "bigint"}
# Journals are append-only, so buckets need no partition folders: sorted files allow data skipping.
_BUCKET_GROUP_EXPR = "bucket DIV 16"

Derivation = Callable[[DataFrame, Sequence[str]], DataFrame]


class Journal:
    """Append-only table whose write cost depends only on the partitions a batch touches.

    Within a partition, each batch is written to a `batches=<n>-<n>` folder, so retries are
    idempotent. Once a partition has `fan_in` folders in a completed range of `fan_in` batches, or
    of a power of `fan_in`, they are compacted into one folder for that range. Reading a partition
    therefore scans at most a few dozen folders, regardless of the number of batches.

    A folder whose range is contained in another's is never read again and is left for retention
    to clean up.

    Args:
        condense: Drops redundant rows. It needs a shuffle and would remove little within a single
            batch, so it only runs during compaction. Readers must tolerate redundant rows.
    """

    fan_in = 8
    # Maximum number of rows in a partition that `derive` processes in a single task.
    task_rows = 1_000_000

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: TableLayout,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        (self._partition,) = layout.partition_by
        schema = {**layout.schema, "batch_id": "bigint", "batches": "string"}
        batch_layout = TableLayout(
            layout.name, schema, (self._partition, "batches"), layout.sort_by
        )
        self._table = batch_layout.at(spark, folder)
        self._folder = Folder(spark, self._table.path)
        self._condense = condense

    def add(self, rows: DataFrame, batch_id: int) -> list:
        """Append a batch's rows and return the affected partition values."""
        return [value for (value,) in self.add_by(rows, batch_id)]

    def add_by(self, rows: DataFrame, batch_id: int, *columns: str) -> list[tuple]:
        """Append a batch and return its distinct partition and low-cardinality `columns` values."""
        _, distinct_keys = run_concurrently(
            self._table.spark,
            lambda: self._write(
                rows.withColumn("batch_id", F.lit(batch_id)), batch_id, batch_id
            ),
            rows.select(self._partition, *columns).distinct().collect,
        )
        partitions = list({row[0] for row in distinct_keys})
        for (first, last), folders in self._due_for_merging(
            partitions, batch_id
        ).items():
            self._write(self._condense(self._table.read_folders(folders)), first, last)
        return distinct_keys

    def read(self, partitions: Container | None = None) -> DataFrame:
        """Return the rows of all batches with their `batch_id`, optionally pruning partitions."""
        active = (
            self._in_force(name).values() for name in self._table.partitions(partitions)
        )
        folders = [
            folder for partition_folders in active for folder in partition_folders
        ]
        return self._table.read_folders(folders).drop("batches")

    def derive(
        self, table: StoredTable, partitions: Collection, transform: Derivation
    ) -> None:
        """Recompute the given partitions of a table that is partitioned like the journal.

        A single shuffle sends each partition to one task, which both transforms and writes it. In
        that case `transform` receives the column the rows are partitioned by. For partitions too
        large for one task it receives no columns and must distribute the rows itself.
        """
        column = self._partition
        row_counts = self.read(partitions).groupBy(column).count()
        oversized = {
            value
            for value, _ in row_counts.where(F.col("count") > self.task_rows).collect()
        }
        if regular := set(partitions) - oversized:
            table.write(
                transform(self.read(regular).repartition(column), [column]),
                gather=False,
            )
        if oversized:
            table.write(transform(self.read(oversized), []))

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        metadata = {
            "batch_id": F.col("batch_id").cast("bigint"),
            "batches": F.lit(f"{first}-{last}"),
        }
        self._table.write(rows.withColumns(metadata))

    def _in_force(self, partition: str) -> dict[int, str]:
        """Return a partition's folders not superseded by compaction, keyed by first batch ID."""
        names = (
            name.removeprefix("batches=") for name in self._folder.names(partition)
        )
        batch_ranges = (tuple(map(int, name.split("-"))) for name in names)
        folders, last_covered = {}, -1
        for first, last in sorted(
            batch_ranges, key=lambda bounds: (bounds[0], -bounds[1])
        ):
            if last > last_covered:
                folders[first], last_covered = (
                    f"{partition}/batches={first}-{last}",
                    last,
                )
        return folders

    def _due_for_merging(
        self, partitions: list, batch_id: int
    ) -> dict[tuple[int, int], list[str]]:
        to_compact = defaultdict(list)
        for partition in (
            self._table.partitions(partitions) if batch_id >= self.fan_in else ()
        ):
            folders_by_range = defaultdict(list)
            for first, folder in self._in_force(partition).items():
                folders_by_range[self._finished_span(first, batch_id)].append(folder)
            for batch_range, folders in folders_by_range.items():
                if len(folders) >= self.fan_in:
                    to_compact[batch_range] += folders
        return to_compact

    def _finished_span(self, batch_id: int, current_batch_id: int) -> tuple[int, int]:
        """Return the widest aligned range containing a batch that ends before the current batch.

        The current batch is excluded because it may be retried.
        """
        width = 1
        while batch_id // (width * self.fan_in) < current_batch_id // (
            width * self.fan_in
        ):
            width *= self.fan_in
        first = batch_id // width * width
        return first, first + width - 1


class AlarmJournal:
    """Journal of accepted alarms, partitioned by day and sorted by bucket within each file."""

    LAYOUT = TableLayout(
        "alarms",
        {
            **INCIDENT_KEY,
            "crib": "bigint",
            "event_ts": "timestamp_ntz",
            "bucket": "bigint",
        },
        partition_by=("report_date",),
        sort_by=("bucket", "event_ts"),
        keep_together=_BUCKET_GROUP_EXPR,
    )

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules, sharding: Sharding
    ) -> None:
        self._journal = Journal(spark, folder, self.LAYOUT)
        self._rules = rules
        self._sharding = sharding

    def add(self, events: DataFrame, batch_id: int) -> CellSet:
        """Append the accepted alarms from a batch's event log rows and return their cells."""
        alarms = accepted_alarms(events, self._rules).select(
            "*", self._sharding.bucket("employee_id")
        )
        return CellSet.of(self._journal.add_by(alarms, batch_id, "bucket"))

    def read(self, days: Days, cells: CellSet | None = None) -> DataFrame:
        """Return the alarms for `days`, optionally filtered to `cells`."""
        alarms = self._journal.read(days)
        return alarms if cells is None else alarms.where(cells.have_row("report_date"))


class VersionJournal:
    """Journal of transaction versions, organized by day and (employee, bin) hash bucket.

    A new version can move a transaction to another day, employee or bin. Its previous cell then
    gets a tombstone with just the transaction number and the newer `received_ts`. Each cell can
    thus resolve its current rows independently, and a batch touches every cell it changes.

    An index partitioned by block of transaction numbers records the cells each transaction has been
    in. A batch reads only the blocks containing its own numbers, no matter how old the
    transactions it corrects are.
    """

    LAYOUT = TableLayout(
        "versions",
        {**CRIB_TRANSACTIONS, **_CELL_KEY},
        partition_by=("day",),
        sort_by=("bucket", "trans_number"),
        keep_together=_BUCKET_GROUP_EXPR,
    )
    INDEX_LAYOUT = TableLayout(
        "cells_by_number",
        {
            "trans_number": "bigint",
            **_CELL_KEY,
            "received_ts": "timestamp_ntz",
            "block": "bigint",
        },
        partition_by=("block",),
        sort_by=("trans_number",),
    )

    def __init__(self, spark: SparkSession, folder: str, sharding: Sharding) -> None:
        self._journal = Journal(spark, folder, self.LAYOUT, _get_latest_per_cell)
        self._index = Journal(spark, folder, self.INDEX_LAYOUT, _get_latest_per_cell)
        self._sharding = sharding

    def add(self, versions: DataFrame, batch_id: int) -> CellSet:
        """Append a batch's versions and return the cells that gain or lose a version."""
        day = F.expr("CAST(coalesce(trans_ts, received_ts) AS DATE) AS day")
        bucketed = versions.select("*", day, self._sharding.bucket("issued_to"))
        entries = bucketed.unionByName(
            self._stubs(bucketed, batch_id), allowMissingColumns=True
        )
        return CellSet.of(self._journal.add_by(entries, batch_id, "bucket"))

    def read(self, days: Days, cells: CellSet | None = None) -> DataFrame:
        """Return the versions and tombstones for `days`, optionally filtered to `cells`."""
        entries = self._journal.read(days)
        return entries if cells is None else entries.where(cells.have_row("day"))

    @staticmethod
    def current(entries: DataFrame) -> DataFrame:
        """Return the transactions whose latest version is in the cells that were read."""
        # A version ties with its own tombstones in other cells, so break ties in its favor.
        latest_first = [F.desc("received_ts"), F.desc_nulls_last("trans_ts")]
        unique, repeated = split_repeated(entries)
        deduplicated = first_per_group(
            repeated, ["trans_number"], latest_first, 1, "age"
        ).drop("age")
        latest = unique.unionByName(deduplicated)
        return latest.where("trans_ts IS NOT NULL").selectExpr(
            *CRIB_TRANSACTIONS, "bucket"
        )

    def _stubs(self, versions: DataFrame, batch_id: int) -> DataFrame:
        incoming = versions.select(
            "trans_number", *_CELL_KEY, "received_ts", self._sharding.block()
        )
        index_entries = self._index.read(self._index.add(incoming, batch_id))
        # A transaction received only once cannot have moved, so it needs no tombstone.
        _, repeated = split_repeated(index_entries)
        transaction_window = Window.partitionBy("trans_number")
        tombstones = (
            repeated.groupBy("trans_number", *_CELL_KEY)
            .agg(
                F.max("received_ts").alias("newest_here"),
                F.max("batch_id").alias("batch_id"),
            )
            .withColumn("received_ts", F.max("newest_here").over(transaction_window))
            .withColumn("batch_id", F.max("batch_id").over(transaction_window))
            .where(f"newest_here < received_ts AND batch_id >= {batch_id}")
        )
        return materialize(tombstones.drop("newest_here", "batch_id"), "stubs")


def _get_latest_per_cell(versions: DataFrame) -> DataFrame:
    latest = first_per_group(
        versions, ["trans_number", *_CELL_KEY], [F.desc("received_ts")], 1, "age"
    )
    return latest.drop("age")
