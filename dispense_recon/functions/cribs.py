"""Parse dispenser (crib) numbers from bin names and roster entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Limit to 18 digits so the value always fits in a bigint.
_NUMBER_PATTERN = "([0-9]{1,18})"
_BIN_NAME_PATTERN = rf"\A{_NUMBER_PATTERN}(?:-|\z)"
CRIB_SPEC_PATTERN = f" *{_NUMBER_PATTERN} *(?:- *{_NUMBER_PATTERN} *)?"


def crib_number(crib_bin: Column | str) -> Column:
    """Extract the number before the first dash of a bin name like `17-A03`; null if not numeric."""
    return F.regexp_extract(crib_bin, _BIN_NAME_PATTERN, 1).try_cast("bigint")


def crib_bounds(crib_spec: Column | str) -> Column:
    """Parse `N` or `LO-HI` into a (first_crib, last_crib) struct; null if malformed or reversed."""
    low, high = (
        F.regexp_extract(crib_spec, rf"\A{CRIB_SPEC_PATTERN}\z", group).try_cast(
            "bigint"
        )
        for group in (1, 2)
    )
    high = F.coalesce(high, low)
    return F.when(
        low <= high, F.struct(low.alias("first_crib"), high.alias("last_crib"))
    )
