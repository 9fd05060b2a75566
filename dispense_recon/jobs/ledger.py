"""Materialize the ledger as a table.

Selecting the current versions and validating keys takes up to three shuffles of the transactions.
Reports and analyses that read the stored ledger skip all of them. `refresh_ledger` updates it
incrementally as corrections arrive and master rows change.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispense_recon.days import ALL_DAYS, Days
from dispense_recon.functions.times import interval_literal, timestamp_ntz_literal
from dispense_recon.operators.bloom import BloomFilter
from dispense_recon.operators.joins import find_rows_not_in_all
from dispense_recon.operators.ledger import with_filled_attributes
from dispense_recon.operators.ordered import (
    SplitPoint,
    split_points_literal,
    downsample_split_points,
)
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.sources.master_copies import MasterSnapshots
from dispense_recon.sources.schemas import LEDGER, MASTER_TABLES
from dispense_recon.sources.store import TableLayout
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import materialize

LEDGER_TABLE = TableLayout(
    "ledger",
    {**LEDGER, "related_key": "bigint", "trans_date": "date"},
    partition_by=("trans_date",),
    sort_by=("trans_type", "crib_bin"),
)
# Tracks the built date ranges, to distinguish a day with no transactions from one never built.
# Each row holds the build's `received_ts` watermark and the split points for its bursts.
_BUILDS_TABLE = TableLayout(
    "ledger_days",
    {
        "first": "date",
        "last": "date",
        "until": "timestamp_ntz",
        "cuts": "array<array<bigint>>",
    },
    partition_by=(),
    sort_by=("first",),
)
# A refresh is recorded here only after all stored days are up to date as of its watermark.
_REFRESHES_TABLE = TableLayout(
    "ledger_refreshes", {"until": "timestamp_ntz"}, (), ("until",)
)


def run_ledger(tables: SourceTables, output: str, days: Days = ALL_DAYS) -> DataFrame:
    """Build the ledger for `days`, overwrite those partitions, and return the stored rows."""
    masters = _snapshot_master_tables(tables, output)
    _LedgerBuilder(tables["crib_transactions"], masters, days).store(output)
    return LEDGER_TABLE.at(tables.spark, output).read(days)


def refresh_ledger(
    tables: SourceTables, output: str, overlap: timedelta = timedelta(days=1)
) -> Days:
    """Rebuild the stale ledger partitions and return their days.

    The change candidates are the transactions with a version received since the last refresh, or
    with a changed master row. Only their ledger rows are recomputed and compared with the stored
    rows, and a day is rewritten only if they differ. Days that were never built are skipped. An
    interrupted refresh is completed by the next one.

    Args:
        overlap: Lookback before the last refresh's `received_ts` watermark, to catch rows that the
            database had timestamped but not yet made visible.
    """
    spark = tables.spark
    masters = _snapshot_master_tables(tables, output)
    versions = tables["crib_transactions"]
    builds = _BUILDS_TABLE.at(spark, output).read()
    built_days = Days.spanning(builds.select("first", "last").distinct().collect())
    refreshes = _REFRESHES_TABLE.at(spark, output)
    watermark = _get_watermark(builds, refreshes.read())
    is_recent = F.col("received_ts") >= _nullable_timestamp_literal(
        watermark
    ) - interval_literal(overlap)
    recent = versions.where(is_recent) if watermark else versions
    candidates = (
        recent.unionByName(masters.affected(versions)) if masters.differ() else recent
    )
    candidates = materialize(
        candidates.select("trans_number", "received_ts"), "suspects"
    )
    count, min_key, max_key, new_watermark = candidates.selectExpr(
        "count(*)", "min(trans_number)", "max(trans_number)", "max(received_ts)"
    ).first()

    # Both sides use the same Bloom filter, so a false positive only costs an extra comparison.
    bloom_filter = BloomFilter(candidates, "trans_number", count)
    in_range = F.col("trans_number").between(min_key, max_key)
    recomputed = _LedgerBuilder(
        bloom_filter.passing(versions.where(in_range)), masters
    ).rows()
    stored = bloom_filter.passing(LEDGER_TABLE.at(spark, output).read().where(in_range))
    changed = find_rows_not_in_all([recomputed, stored]).where(
        built_days.has_date("trans_date")
    )
    if stale_days := Days.found_in(changed, "trans_date"):
        _LedgerBuilder(versions, masters, stale_days).store(output)
    refreshes.append(
        spark.range(0, 1, 1, 1).select(
            _nullable_timestamp_literal(new_watermark).alias("until")
        )
    )
    masters.settle()
    return stale_days


class LedgerReconciliation(Reconciliation):
    """Reconciliation over the stored ledger in an output directory, as of its last build or refresh.

    Reads only the event log and the roster from the source, not the transactions or master tables.
    The ledger is scanned once, and the only full shuffle co-locates transactions with incidents.

    Raises:
        ValueError: If the ledger is missing a requested day, or a neighbouring day whose
            transactions could match it.
    """

    def __init__(
        self,
        tables: SourceTables,
        output: str,
        rules: Rules = DEFAULT_RULES,
        days: Days = ALL_DAYS,
    ) -> None:
        if rules.legacy:
            raise ValueError(
                "the legacy layout shows raw attributes, which the ledger has filled"
            )
        super().__init__(tables, rules, days)
        start, end = self.transaction_days.ends
        cuts_sql = f"max_by(cuts, until) FILTER (WHERE first <= DATE'{end}' AND last >= DATE'{start}')"
        builds = _BUILDS_TABLE.at(tables.spark, output).read().groupBy("first", "last")
        self._periods = builds.agg(F.expr(cuts_sql).alias("cuts")).collect()
        if not self.transaction_days <= Days.spanning(
            period[:2] for period in self._periods
        ):
            raise ValueError(
                f"the ledger in {output} lacks days between {start} and {end}"
            )
        stored = LEDGER_TABLE.at(tables.spark, output).read(self.transaction_days)
        self.ledger = stored.drop("trans_date")
        self.transactions = self.ledger.withColumnRenamed("employee_id", "issued_to")

    def _find_cuts(self) -> list[SplitPoint]:
        split_points = (
            point for period in self._periods for point in period.cuts or ()
        )
        return downsample_split_points(self.tables.spark, split_points)

    def _matchable(self) -> DataFrame:
        return self.ledger

    def _admit(self, candidates: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        return candidates


class _LedgerBuilder(Reconciliation):
    """Builds the ledger from the given transaction versions and the latest master snapshot."""

    more_figures = ((F.max, "received_ts"),)

    def __init__(
        self, versions: DataFrame, masters: MasterSnapshots, days: Days = ALL_DAYS
    ) -> None:
        super().__init__(
            masters.latest().substituting(crib_transactions=versions), days=days
        )

    def rows(self) -> DataFrame:
        ledger = with_filled_attributes(self.ledger).withColumn(
            "trans_date", F.to_date("trans_ts")
        )
        return ledger.where(self.days.has_date("trans_date")).select(
            *LEDGER_TABLE.schema
        )

    def store(self, output: str) -> None:
        spark, (*_, watermark) = self.tables.spark, self._overview.figures
        metadata = {
            "until": _nullable_timestamp_literal(watermark),
            "cuts": split_points_literal(self.burst_cuts),
        }
        LEDGER_TABLE.at(spark, output).replace(self.rows(), self.days)
        if values_sql := ", ".join(
            f"(DATE'{start}', DATE'{end}')" for start, end in self.days.spans
        ):
            periods = spark.sql(f"VALUES {values_sql}").toDF("first", "last")
            _BUILDS_TABLE.at(spark, output).append(
                periods.withColumns(metadata).coalesce(1)
            )


def _snapshot_master_tables(tables: SourceTables, output: str) -> MasterSnapshots:
    validated_tables = tables.checked("crib_transactions", *MASTER_TABLES)
    masters = MasterSnapshots(validated_tables, f"{output}/ledger_masters")
    masters.take()
    return masters


def _get_watermark(builds: DataFrame, refreshes: DataFrame) -> datetime | None:
    """Return the `received_ts` up to which every stored day is known to be current, if any."""
    (refresh_watermark,) = refreshes.agg(F.max("until")).first()
    build_watermark_sql = "IF(every(until IS NOT NULL), min(until), NULL)"
    return refresh_watermark or builds.selectExpr(build_watermark_sql).first()[0]


def _nullable_timestamp_literal(timestamp: datetime | None) -> Column:
    return (
        timestamp_ntz_literal(timestamp)
        if timestamp
        else F.lit(None).cast("timestamp_ntz")
    )
