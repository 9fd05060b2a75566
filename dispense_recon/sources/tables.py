"""Read and validate the source tables in a directory."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.days import Days
from dispense_recon.session import run_concurrently
from dispense_recon.sources.schemas import EVENT_LOG, SOURCE_TABLES, to_ddl
from dispense_recon.sources.store import StoredTable, TableLayout
from dispense_recon.sources.workspace import Folder

# Partition column of an event log that is partitioned by the date of `event_ts`.
LOG_DATE = "log_date"

_PARTITIONED_LOG = TableLayout(
    "event_log.parquet",
    {**EVENT_LOG, LOG_DATE: "string"},
    (LOG_DATE,),
    tuple(EVENT_LOG),
)


class SchemaError(ValueError):
    """A source table is missing a declared column or has a column of the wrong type."""


class DatePrunableLog(Protocol):
    """An event log that supports partition pruning by date."""

    def read(self, days: Container[str | None] | None = None, /) -> DataFrame:
        """Read the rows whose `log_date` string is in `days`, or all rows by default."""


class SourceTables:
    """The Parquet tables at `<source_dir>/<name>.parquet`, read with their declared schemas.

    `tables["event_log"]` returns a DataFrame. Tables are loaded lazily, so the directory only needs
    the tables that the current job reads. The event log may be partitioned as
    `log_date=<date of event_ts>`, in which case `log` reads only the partitions it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        partitioned_log: DatePrunableLog | None = None,
        **overrides: DataFrame,
    ) -> None:
        self.spark = spark
        self.folder = source_dir
        self._given_log = partitioned_log
        self._substitutes = overrides
        self._opened = dict(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def log(self, days: Days, untimed: bool = False) -> DataFrame:
        """Read the events logged on `days`.

        If `untimed` is set, also include rows with a null `event_ts` received on those days.
        """
        predicate = days.has_time("event_ts")
        if untimed:
            predicate |= F.isnull("event_ts") & days.has_time("received_ts")
        if self._filed_log is None:
            return self["event_log"].where(predicate)
        return (
            self._filed_log.read(_LogDatePartitions(days, untimed))
            .where(predicate)
            .select(*EVENT_LOG)
        )

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def substituting(self, **overrides: DataFrame) -> SourceTables:
        """Return a copy with the given tables overridden, for example by the roster file."""
        return SourceTables(
            self.spark, self.folder, self._given_log, **self._substitutes | overrides
        )

    def with_filed_log(self, partitioned_log: DatePrunableLog) -> SourceTables:
        """Return a copy that reads events from the given date-partitioned log."""
        other_overrides = {
            name: df for name, df in self._substitutes.items() if name != "event_log"
        }
        return SourceTables(self.spark, self.folder, partitioned_log, **other_overrides)

    def reopened(self) -> SourceTables:
        """Return a copy with fresh file listings, for jobs whose tables change while they run."""
        return self.substituting()

    def checked(self, *names: str) -> SourceTables:
        """Validate the named tables' schemas and return `self`, or raise `SchemaError`.

        Parquet reads a missing column as nulls, which would silently produce an empty report, so
        jobs call this before writing anything. A partitioned log is instead validated when its
        partitions are read.
        """
        names_to_check = [
            name
            for name in names
            if name not in self._substitutes and not self._filed(name)
        ]
        checks = (
            partial(_find_schema_mismatches, self.spark, name, self.path(name))
            for name in names_to_check
        )
        if mismatches := [
            mismatch
            for result in run_concurrently(self.spark, *checks)
            for mismatch in result
        ]:
            raise SchemaError("; ".join(mismatches))
        return self

    @cached_property
    def _filed_log(self) -> DatePrunableLog | None:
        if "event_log" in self._substitutes:
            return None
        if self._given_log or not Folder(
            self.spark, self.path("event_log")
        ).is_split_by(LOG_DATE):
            return self._given_log
        return _PartitionedLog(_PARTITIONED_LOG.at(self.spark, self.folder))

    def _filed(self, name: str) -> bool:
        return name == "event_log" and self._filed_log is not None

    def _open(self, name: str) -> DataFrame:
        if self._filed(name):
            return self._filed_log.read().select(*EVENT_LOG)
        return self.spark.read.schema(to_ddl(SOURCE_TABLES[name])).parquet(
            self.path(name)
        )


@dataclass(frozen=True)
class _PartitionedLog:
    """A date-partitioned event log stored in the source directory."""

    table: StoredTable

    def read(self, days: Container[str | None] | None = None) -> DataFrame:
        partition_dirs = self.table.partitions(days)
        paths = [f"{self.table.path}/{name}" for name in partition_dirs]
        if paths and (
            mismatches := _find_schema_mismatches(self.table.spark, "event_log", *paths)
        ):
            raise SchemaError("; ".join(mismatches))
        return self.table.read_folders(partition_dirs)


@dataclass(frozen=True)
class _LogDatePartitions:
    """The `log_date` partition values that cover the given days."""

    days: Days
    untimed: bool

    def __contains__(self, text: str | None) -> bool:
        if text is None:
            return self.untimed
        try:
            return date.fromisoformat(text) in self.days
        except ValueError:
            # A year before 1 or after 9999 only matches a date range unbounded on that side.
            return (date.max if text.startswith("+") else date.min) in self.days


def _find_schema_mismatches(spark: SparkSession, name: str, *paths: str) -> list[str]:
    actual_types = dict(spark.read.parquet(*paths).dtypes)
    return [
        f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in SOURCE_TABLES[name].items()
        if actual_types.get(column) != expected_type
    ]
