"""Choosing among the versions of a transaction.

A transaction number comes again whenever the transaction is closed, reopened or corrected. Rows
that also agree in `received_ts` are copies of one version.

`gathered_by` names columns that follow from the number, and by which the rows are partitioned
already. An operator that is given them keeps them, and shuffles nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispense_recon.functions.times import timestamp_ntz_literal
from dispense_recon.operators.bloom import MAX_BLOCKS, BloomFilter
from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.ordered import (
    AggregateSpec,
    first_per_group,
    with_neighbours,
)
from dispense_recon.sources.schemas import CRIB_TRANSACTIONS
from dispense_recon.sources.workspace import materialize

VERSION_KEY = ("trans_number", "received_ts")
# What a version says about its transaction.
CONTENT_COLUMNS = tuple(name for name in CRIB_TRANSACTIONS if name not in VERSION_KEY)
# How many versions there are, their range of numbers, and their first arrival.
EXTENT_AGGREGATES: tuple[AggregateSpec, ...] = (
    (F.sum, "1"),
    (F.min, "trans_number"),
    (F.max, "trans_number"),
    (F.min, "received_ts"),
)


def current_versions(
    transactions: DataFrame, gathered_by: Sequence[str] = ()
) -> DataFrame:
    """One row per transaction: the version that was received last."""
    return _deduplicate_versions(
        transactions, [*gathered_by, "trans_number"], F.desc("received_ts")
    )


def get_original_versions(transactions: DataFrame) -> DataFrame:
    """One row per transaction: the version that was received first."""
    return _deduplicate_versions(transactions, ["trans_number"], F.asc("received_ts"))


def distinct_versions(
    transactions: DataFrame, gathered_by: Sequence[str] = ()
) -> DataFrame:
    """One row per version, however many copies it has."""
    return _deduplicate_versions(
        transactions, [*gathered_by, *VERSION_KEY], F.asc("received_ts")
    )


def with_validity_periods(
    transactions: DataFrame, gathered_by: Sequence[str] = ()
) -> DataFrame:
    """Each version with its `version_seq`, the period in which it was current, and its changes.

    `valid_to` is the next version's `valid_from`, and null for the latest. `changed_columns` names
    the columns that differ from the version before; it is empty for the first.
    """
    versions = distinct_versions(
        transactions.select(*CRIB_TRANSACTIONS, *gathered_by), gathered_by
    )
    whole = F.struct("received_ts", *CONTENT_COLUMNS)
    number = [*gathered_by, "trans_number"]
    placed = with_neighbours(
        versions, number, ["received_ts"], whole, gathered=bool(gathered_by)
    )
    changes = ", ".join(
        f"IF({name} <=> previous.{name}, NULL, '{name}')" for name in CONTENT_COLUMNS
    )
    return placed.selectExpr(
        "trans_number",
        "place AS version_seq",
        "received_ts AS valid_from",
        "next.received_ts AS valid_to",
        *CONTENT_COLUMNS,
        f"IF(place = 1, array(), array_compact(array({changes}))) AS changed_columns",
        *gathered_by,
    )


def split_repeated(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that are the only one of their number, and all the other rows.

    Most transactions come once, and leave nothing to choose. Only the numbers are shuffled to find
    those that repeat, which takes two jobs, and a Bloom filter of them parts the rows where they
    lie. It lets a few single rows into the second part, but never parts the rows of one number.
    """
    counts = versions.groupBy("trans_number").count()
    numbers = materialize(counts.where("count > 1").drop("count"), "repeated-numbers")
    repeated = BloomFilter(numbers, "trans_number", numbers.count())
    return repeated.failing(versions), repeated.passing(versions)


def filter_versions(
    transactions: DataFrame,
    wanted: Column,
    max_broadcast: int = MAX_BLOCKS,
    extent: Sequence | None = None,
) -> DataFrame:
    """The versions that satisfy `wanted`, and a stub for each other one that may supersede them.

    Filtering by date before choosing versions would revive a transaction that a correction has
    moved to another day, and filtering afterwards would shuffle all history. A stub has only
    `trans_number` and `received_ts`: enough to win the choice, and then to be dropped for having
    no time.

    The `EXTENT` of the wanted versions lets the search for stubs skip files. One small job finds
    it, unless the caller knows it. The wanted numbers are then broadcast as a Bloom filter of at
    most `max_broadcast` rows, so that hardly any other stub is shuffled.
    """
    chosen = transactions.where(wanted)
    if extent is None:
        extent = chosen.agg(
            *(aggregate(F.expr(value)) for aggregate, value in EXTENT_AGGREGATES)
        ).first()
    count, lowest, highest, since = extent
    if since is None:
        return chosen
    later = (
        transactions.where(F.col("trans_number").between(lowest, highest))
        .where(
            (F.col("received_ts") > timestamp_ntz_literal(since))
            & ~wanted.eqNullSafe(True)
        )
        .select(*VERSION_KEY)
    )
    stubs = BloomFilter(chosen, "trans_number", count, max_broadcast).passing(later)
    return chosen.unionByName(stubs, allowMissingColumns=True)


def get_versions_for_runs(transactions: DataFrame, runs: DataFrame) -> DataFrame:
    """Versions with `superseded_ts`, such that each run finds the version that was current for it.

    A run sees the version with `received_ts <= run_ts < superseded_ts`, null meaning never. Of the
    versions that arrive on one day with no run between them only the last is kept, so however
    often a number repeats, its window holds no more rows than there are days and runs. A number
    that comes once is never superseded, and its row is not shuffled.
    """
    single, repeated = split_repeated(transactions)
    run_times = runs.groupBy(F.to_date("run_ts").alias("_day")).agg(
        F.collect_set("run_ts").alias("_run_times")
    )
    dated = repeated.withColumn("_day", F.to_date("received_ts"))
    placed = lookup_join(dated, run_times, ["_day"], "left").selectExpr(
        "* EXCEPT (_run_times)",
        "size(filter(_run_times, run_ts -> run_ts < received_ts)) AS _runs_missed",
    )
    telling = _deduplicate_versions(
        placed, ["trans_number", "_day", "_runs_missed"], F.desc("received_ts")
    )
    by_arrival = Window.partitionBy("trans_number").orderBy("received_ts")
    ended = telling.drop("_day", "_runs_missed").withColumn(
        "superseded_ts", F.lead("received_ts").over(by_arrival)
    )
    return single.unionByName(ended, allowMissingColumns=True)


def _deduplicate_versions(
    versions: DataFrame, group: list[str], preference: Column
) -> DataFrame:
    return first_per_group(versions, group, [preference], 1, "_version").drop(
        "_version"
    )
