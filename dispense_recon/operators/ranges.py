"""Joining crib numbers to the ranges that cover them, without comparing all with all."""

from pyspark.sql import DataFrame

# A range is indexed under at most 2**_CELL_BITS + 1 cells.
_CELL_BITS = 8
# An index row is a handful of numbers, so this many stay below about 100 MB.
MAX_BROADCAST_CELLS = 500_000
_CHUNK_SIZE = 10_000


class CribRangeIndex:
    """An index over rows with inclusive bounds `first_crib` and `last_crib`, which may overlap.

    A range of up to 256 cribs is listed under each of its cribs, a wider one under each block of
    256 cribs that it touches, a still wider one under blocks of 256 such blocks, and so on. A
    mistyped range such as `1-999999999999` thus costs no more than an ordinary one, and finding
    the ranges over a crib is an equi-join.

    Building the index runs one small job, which learns the block sizes in use and whether the
    index is small enough to broadcast.
    """

    def __init__(
        self, ranges: DataFrame, max_broadcast_cells: int = MAX_BROADCAST_CELLS
    ) -> None:
        shift = (
            f"(length(bin(last_crib - first_crib)) - 1) DIV {_CELL_BITS} * {_CELL_BITS}"
        )
        cells = ranges.selectExpr("*", f"CAST({shift} AS INT) AS _shift").selectExpr(
            "*", "explode(sequence(first_crib >> _shift, last_crib >> _shift)) AS _cell"
        )
        cells_by_shift = dict(cells.groupBy("_shift").count().collect())
        small = sum(cells_by_shift.values()) <= max_broadcast_cells
        self._cells = cells.hint("broadcast" if small else "merge")
        self._shifts = sorted(cells_by_shift) or [0]

    def covering(self, rows: DataFrame, crib: str = "crib") -> DataFrame:
        """Each row once for every range that covers its crib, with that range's columns."""
        shifts = ", ".join(map(str, self._shifts))
        probes = rows.selectExpr("*", f"explode(array({shifts})) AS _shift").selectExpr(
            "*", f"{crib} >> _shift AS _cell"
        )
        return (
            probes.join(self._cells, ["_shift", "_cell"])
            .where(f"{crib} BETWEEN first_crib AND last_crib")
            .drop("_shift", "_cell")
        )


def expand_ranges(rows: DataFrame, first: str, last: str, number: str) -> DataFrame:
    """Each row once per whole `number` from `first` up to `last`, which must not be smaller.

    Ranges are cut into chunks and dealt out first, so that no task has to unroll a wide one.
    """
    chunks = rows.selectExpr(
        "*", f"explode(sequence({first}, {last}, {_CHUNK_SIZE})) AS _start"
    )
    return chunks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism
    ).selectExpr(
        "* EXCEPT (_start)",
        f"explode(sequence(_start, least(_start + {_CHUNK_SIZE - 1}, {last}))) AS {number}",
    )
