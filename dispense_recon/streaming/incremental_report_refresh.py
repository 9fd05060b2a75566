"""Incremental refresh of the report table.

Alarms only match transactions with the same employee and bin, so the report rows for each
(employee, bin) key are independent of all other keys. The live report is therefore partitioned into
cells, by day and hash bucket of that key, and a batch reconciles and overwrites only the cells it
may have changed. Likewise, a roster or master table change recomputes only the affected cells.
"""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.days import ALL_DAYS, Days
from dispense_recon.jobs.quarantine import REJECTED_ALARMS, with_log_date
from dispense_recon.jobs.report import REPORT_TABLE
from dispense_recon.operators.alarms import rejected_alarms
from dispense_recon.operators.ordered import SplitPoint, burst_cuts
from dispense_recon.operators.ranges import CribRangeIndex
from dispense_recon.plans.reconciliation import LEDGER_EMPLOYEE_BIN_KEY, Reconciliation
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.session import run_concurrently
from dispense_recon.sources.master_copies import MasterSnapshots
from dispense_recon.sources.schemas import MASTER_TABLES, REPORT, TRANSACTION_DETAIL
from dispense_recon.sources.tables import SourceTables
from dispense_recon.streaming.cells import CellSet, Sharding
from dispense_recon.streaming.journals import AlarmJournal, Journal, VersionJournal
from dispense_recon.streaming.live_table import Batch, LiveTable

_REJECTED_ALARMS = replace(REJECTED_ALARMS, name="quarantine/streamed_alarms")
_STATIC_TABLES = (*MASTER_TABLES, "tenants")


class LiveReportTable(LiveTable):
    """Incrementally maintained report that matches a full recompute after every batch.

    The source only needs the roster and master tables. Changes to them are applied to all days on
    the next batch, or immediately via `follow_masters`. `jobs.report.read_report` reads this table
    just like the batch job's. Unparseable alarms are quarantined in `quarantine/streamed_alarms`.
    """

    feeds = ("event_log", "crib_transactions")
    # Buckets already split each day. Also splitting by tenant would create many more small files.
    layout = replace(
        REPORT_TABLE,
        schema={**REPORT, "bucket": "bigint"},
        partition_by=("report_date", "bucket"),
        keep_together="0",
    )
    storage_columns = ("bucket",)

    def __init__(
        self,
        tables: SourceTables,
        output: str,
        rules: Rules = DEFAULT_RULES,
        sharding: Sharding = Sharding(),
    ) -> None:
        super().__init__(tables.checked(*_STATIC_TABLES), output, rules, sharding)
        self.masters = MasterSnapshots(
            tables, f"{self.state_folder}/masters", _STATIC_TABLES
        )
        self.alarms = AlarmJournal(self.spark, self.state_folder, rules, sharding)
        self.versions = VersionJournal(self.spark, self.state_folder, sharding)
        self.rejected_alarms = Journal(self.spark, output, _REJECTED_ALARMS)

    def apply(self, batch: Batch, batch_id: int) -> None:
        """Append the batch to the journals and overwrite the report cells it may affect."""
        events, rules = batch["event_log"], self.rules
        alarm_cells, transaction_cells, *_ = run_concurrently(
            self.spark,
            lambda: self.alarms.add(events, batch_id),
            lambda: self.versions.add(batch["crib_transactions"], batch_id),
            lambda: self.rejected_alarms.add(
                with_log_date(rejected_alarms(events, rules)), batch_id
            ),
            self.masters.take,
        )
        self._refresh(alarm_cells | self._served_by(transaction_cells))

    def follow_masters(self) -> CellSet:
        """Apply roster and master table changes. Call only while the stream is stopped.

        Returns the cells that were overwritten. If nothing has changed, no journal is read.
        """
        self._fix_sharding()
        self.masters.take()
        return self._refresh(CellSet.of([]))

    def rebuild(self, days: Days = ALL_DAYS) -> None:
        """Recompute whole days with the current roster and master tables. Stop the stream first."""
        self._fix_sharding()
        self.masters.take()
        self._replace(days, None)

    def _refresh(self, affected_cells: CellSet) -> CellSet:
        cells = (
            affected_cells | self._edited_cells()
            if self.masters.differ()
            else affected_cells
        )
        if cells:
            self._replace(cells.days, cells)
        self.masters.settle()
        return cells

    def _edited_cells(self) -> CellSet:
        """Find the cells affected by changed master rows or crib ranges, using the journal keys."""
        ranges = CribRangeIndex(
            self.masters.changed(lambda tables: Reconciliation(tables).crib_bounds)
        )
        versions = self.versions.read(ALL_DAYS).where("trans_ts IS NOT NULL")
        affected = ranges.covering(versions).select("day", "bucket")
        affected = affected.union(
            self.masters.affected(versions).select("day", "bucket")
        )
        alarm_cells = CellSet.found_in(
            ranges.covering(self.alarms.read(ALL_DAYS)), "report_date"
        )
        return alarm_cells | self._served_by(CellSet.found_in(affected, "day"))

    def _served_by(self, transaction_cells: CellSet) -> CellSet:
        return transaction_cells.widened(self.rules.days_after, self.rules.days_before)

    def _replace(self, days: Days, cells: CellSet | None) -> None:
        recon = _JournalReconciliation(self, days, cells)
        self.table.replace(recon.report(*TRANSACTION_DETAIL, "bucket"), days, cells)


class _JournalReconciliation(Reconciliation):
    """Reconciliation of the given days, or a subset of their cells, read from the journals."""

    def __init__(
        self, live_report: LiveReportTable, days: Days, cells: CellSet | None
    ) -> None:
        super().__init__(live_report.masters.latest(), live_report.rules, days)
        self._live, self._cells = live_report, cells
        self._served_by = cells and cells.widened(
            self.rules.days_before, self.rules.days_after
        )

    def accepted_alarms(self) -> DataFrame:
        return self._live.alarms.read(self.days, self._cells)

    @cached_property
    def versions(self) -> DataFrame:
        return self._live.versions.read(self.transaction_days, self._served_by)

    @cached_property
    def transactions(self) -> DataFrame:
        return VersionJournal.current(self.versions)

    def offers(self, *columns: str) -> DataFrame:
        # Adjacent cells are read for their transactions only, not alarms, so must produce no rows.
        offers = super().offers(*columns)
        return (
            offers
            if self._cells is None
            else offers.where(self._cells.have_row("report_date"))
        )

    def _find_cuts(self) -> list[SplitPoint]:
        return burst_cuts(self.versions, LEDGER_EMPLOYEE_BIN_KEY)


def incremental_report_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Replay the event log and transactions in several batches and return the stored report."""
    return LiveReportTable.replayed(spark, source)
