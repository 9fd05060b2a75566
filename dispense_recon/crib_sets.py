"""Sets of dispensers (cribs) used to filter on-demand reports and alarm matching."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispense_recon.functions.cribs import CRIB_SPEC_PATTERN

Cribs = int | str | Iterable[int]


@dataclass(frozen=True)
class CribSet:
    """A set of crib numbers, stored as sorted inclusive ranges."""

    spans: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, cribs: Cribs) -> CribSet:
        """Build a set from a crib number, an iterable of them, or a string such as `"1-12,40"`.

        Input order and duplicates are ignored.
        """
        parts = (
            str(cribs).split(",") if isinstance(cribs, int | str) else map(str, cribs)
        )
        merged: list[tuple[int, int]] = []
        for first, last in sorted(map(_bounds, parts)):
            if merged and first <= merged[-1][1] + 1:
                merged[-1] = (merged[-1][0], max(merged[-1][1], last))
            else:
                merged.append((first, last))
        if not merged:
            raise ValueError("name at least one crib, as N or LO-HI")
        return cls(tuple(merged))

    @property
    def ends(self) -> tuple[int, int]:
        """The minimum and maximum crib numbers."""
        return self.spans[0][0], self.spans[-1][1]

    def covers(self, crib: Column) -> Column:
        """Return a set membership predicate. Its min/max check can be pushed down to the scan."""
        within_bounds = crib.between(*self.ends)
        if len(self.spans) == 1:
            return within_bounds
        ranges = F.expr(
            f"array({', '.join(f'array({low}L, {high}L)' for low, high in self.spans)})"
        )
        return within_bounds & F.exists(
            ranges, lambda bounds: crib.between(bounds[0], bounds[1])
        )

    def __str__(self) -> str:
        return "_".join(f"{first}-{last}" for first, last in self.spans)


def _bounds(part: str) -> tuple[int, int]:
    match = re.fullmatch(CRIB_SPEC_PATTERN, part)
    if not match or int(match[1]) > int(match[2] or match[1]):
        raise ValueError(f"cribs must read N or LO-HI with LO <= HI, not {part!r}")
    return int(match[1]), int(match[2] or match[1])
