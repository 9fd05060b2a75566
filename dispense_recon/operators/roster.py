"""Validation and filtering of the manually maintained tenant roster."""

from pyspark.sql import DataFrame

from dispense_recon.functions.cribs import crib_bounds

_ROSTER_STATE_SQL = """
    CASE WHEN _bounds IS NULL OR tenant_id IS NULL THEN 'rejected'
         WHEN inactive = 0 THEN 'active'
         ELSE 'inactive' END AS roster_state
"""


def validate_roster(tenants: DataFrame) -> DataFrame:
    """Add `first_crib`, `last_crib` and `roster_state` to every tenant.

    A tenant with an unparseable crib spec or a null ID is `rejected`. Other tenants are `active`
    only if their `inactive` flag is 0; a null flag is treated as inactive.
    """
    parsed_df = tenants.withColumn("_bounds", crib_bounds("crib_spec"))
    return parsed_df.selectExpr("* EXCEPT (_bounds)", "_bounds.*", _ROSTER_STATE_SQL)


def filter_by_state(roster: DataFrame, *states: str) -> DataFrame:
    """Filter a validated roster to the tenants in any of the given states."""
    return roster.where(roster["roster_state"].isin(*states))
