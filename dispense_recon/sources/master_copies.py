"""Snapshots of tables that are updated in place, and change detection between them.

The roster and master tables are not versioned. A stored table derived from their snapshots can
still be refreshed incrementally, by recomputing only what the changed rows can affect.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispense_recon.operators.joins import with_match_flag, find_rows_not_in_all
from dispense_recon.session import run_concurrently
from dispense_recon.sources.schemas import MASTER_TABLES, SOURCE_TABLES
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import Folder

# Each master table's key column and the corresponding foreign key in the transactions table.
_MASTER_JOIN_KEYS = {
    "employees": ("employee_id", "issued_to"),
    "inventory": ("item", "item"),
    "stations": ("crib_bin", "crib_bin"),
}


class MasterSnapshots:
    """Manage the snapshots from which one stored table is derived.

    A job calls `take`, derives rows from `latest`, and calls `settle` to commit once no stored row
    depends on an earlier snapshot. Until then, the last committed snapshot and all later ones are
    *in use*. A job that fails midway therefore misses no change, even one that is reverted before
    the next run. Snapshots that are no longer in use are left for retention cleanup.

    Args:
        table_names: The tables to snapshot, which must include the master tables.
    """

    def __init__(
        self,
        source: SourceTables,
        folder: str,
        table_names: Sequence[str] = MASTER_TABLES,
    ) -> None:
        self._source = source
        self._path = folder
        self._names = table_names
        self._folder = Folder(source.spark, folder)

    def take(self) -> None:
        """Snapshot the source tables, unless they are unchanged since the latest snapshot."""
        source = self._source.reopened()
        existing_ids = self._folder.names("taken")
        if existing_ids and self._have_same_rows(source, self.latest()):
            return
        snapshot_id = f"{len(existing_ids):010}-{uuid.uuid4().hex}"
        table_path = self._opened(snapshot_id).path
        writes = (
            partial(source[name].write.parquet, table_path(name))
            for name in self._names
        )
        run_concurrently(source.spark, *writes)
        self._folder.make(f"taken/{snapshot_id}")

    def latest(self) -> SourceTables:
        """Return the most recent snapshot."""
        return self._opened(self._in_use()[-1])

    def settle(self) -> None:
        """Commit the latest snapshot, recording that all stored rows are consistent with it."""
        self._folder.make(f"settled/{self._in_use()[-1]}")

    def differ(self) -> bool:
        """Return whether more than one snapshot is in use, without reading any table."""
        return len(self._in_use()) > 1

    def changed(self, query: Callable[[SourceTables], DataFrame]) -> DataFrame:
        """Return the rows that `query` yields for some, but not all, of the snapshots in use."""
        return find_rows_not_in_all(
            [query(self._opened(snapshot_id)) for snapshot_id in self._in_use()]
        )

    def affected(self, transactions: DataFrame) -> DataFrame:
        """Return the transactions whose employee, item or bin was inserted, updated or deleted."""
        flag_columns = {name: f"_{name}_changed" for name in _MASTER_JOIN_KEYS}
        for name, (master_key, foreign_key) in _MASTER_JOIN_KEYS.items():
            changed_keys = self.changed(itemgetter(name)).select(
                F.col(master_key).alias(foreign_key)
            )
            transactions = with_match_flag(
                transactions, changed_keys, [foreign_key], flag_columns[name]
            )
        return transactions.where(" OR ".join(flag_columns.values())).drop(
            *flag_columns.values()
        )

    def _in_use(self) -> list[str]:
        last_committed_id = max(self._folder.names("settled"), default="")
        return sorted(
            snapshot_id
            for snapshot_id in self._folder.names("taken")
            if snapshot_id >= last_committed_id
        )

    def _opened(self, snapshot_id: str) -> SourceTables:
        return SourceTables(self._source.spark, f"{self._path}/copies/{snapshot_id}")

    def _have_same_rows(self, left: SourceTables, right: SourceTables) -> bool:
        """Return whether the signed row hashes sum to zero, using one job and no row shuffle."""

        def compute_signed_hashes(
            tables: SourceTables, name: str, sign: int
        ) -> DataFrame:
            row_json = F.to_json(F.struct(*SOURCE_TABLES[name]))
            signed_hash = F.xxhash64(F.lit(name), row_json).cast("decimal(20)") * sign
            return tables[name].select(signed_hash.alias("hash"))

        sides = ((left, 1), (right, -1))
        hash_dfs = (
            compute_signed_hashes(tables, name, sign)
            for tables, sign in sides
            for name in self._names
        )
        return not reduce(DataFrame.union, hash_dfs).agg(F.sum("hash")).first()[0]
