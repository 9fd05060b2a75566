"""The parts into which live tables are divided, so that a batch rewrites only what it changes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispense_recon.days import Days


@dataclass(frozen=True)
class Sharding:
    """How finely a live table is divided. It changes no result, and is fixed by the first start.

    Attributes:
        pair_buckets: The buckets of (employee, bin) pairs in a day of the report. A late row costs
            one bucket of up to three days, so choose a few files' worth of a day for each.
        numbers_per_block: The transaction numbers in a block of a table that is kept by number.
    """

    pair_buckets: int = 8
    numbers_per_block: int = 100_000

    def __post_init__(self) -> None:
        if min(self.pair_buckets, self.numbers_per_block) < 1:
            raise ValueError("pair_buckets and numbers_per_block must be positive")

    def bucket(self, employee: str) -> Column:
        """The `bucket` of a row's pair. An alarm shares it with all that it can be matched with."""
        return F.expr(
            f"pmod(xxhash64({employee}, crib_bin), {self.pair_buckets}) AS bucket"
        )

    def block(self) -> Column:
        """A transaction's `block` of numbers, which unlike its day and bucket it never leaves."""
        return F.expr(f"trans_number DIV {self.numbers_per_block} AS block")


@dataclass(frozen=True)
class CellSet:
    """A set of cells, each one bucket of one day. The calendar and the buckets bound its size."""

    members: frozenset[tuple[date, int]]

    @classmethod
    def of(cls, cells: Iterable[tuple[date, int]]) -> CellSet:
        """Exactly the given pairs of day and bucket."""
        return cls(frozenset((day, bucket) for day, bucket in cells))

    @classmethod
    def found_in(cls, rows: DataFrame, day: str) -> CellSet:
        """The cells in which rows lie, by their named date column and `bucket`. Runs one job."""
        return cls.of(rows.select(day, "bucket").distinct().collect())

    @property
    def days(self) -> Days:
        """The days on which any of the cells lies."""
        return Days.of(day for day, _ in self.members)

    def widened(self, before: int, after: int) -> CellSet:
        """These cells, and those of the same buckets on the neighbouring days."""
        return CellSet.of(
            (date.fromordinal(ordinal), bucket)
            for day, bucket in self.members
            for ordinal in range(day.toordinal() - before, day.toordinal() + after + 1)
            if date.min.toordinal() <= ordinal <= date.max.toordinal()
        )

    def have_row(self, day: str) -> Column:
        """Whether a row's named date column and its `bucket` make one of these cells.

        The test of the bucket alone reaches the scan, which then skips the others' rows.
        """
        if not self:
            return F.lit(False)
        buckets = ", ".join(map(str, sorted({bucket for _, bucket in self.members})))
        cells = ", ".join(f"'{each}/{bucket}'" for each, bucket in sorted(self.members))
        return F.expr(
            f"bucket IN ({buckets}) AND concat_ws('/', {day}, bucket) IN ({cells})"
        )

    def __contains__(self, cell: tuple[date, int]) -> bool:
        return cell in self.members

    def __bool__(self) -> bool:
        return bool(self.members)

    def __or__(self, other: CellSet) -> CellSet:
        return CellSet(self.members | other.members)
