"""Convert matched and unmatched candidates into tenant report rows."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import (
    CANCELLED_NO_DROP,
    CANCELLED_OTHER,
    DELIVERED,
    NO_DROP,
)
from dispense_recon.functions.text import or_na, strip_spaces
from dispense_recon.functions.times import is_after_last_full_second
from dispense_recon.operators.ranges import CribRangeIndex
from dispense_recon.rules import Rules

_OUTCOME_SQL = f"""
    CASE WHEN role = 'cancel' THEN IF(_by_alarm, '{CANCELLED_NO_DROP}', '{CANCELLED_OTHER}')
         ELSE IF(_by_alarm, '{NO_DROP}', '{DELIVERED}') END AS outcome
"""


def booked_crib(rules: Rules) -> Column:
    """Return a candidate's crib if its report date is its transaction date, otherwise null."""
    is_same_date = F.expr("CAST(trans_ts AS DATE) = report_date")
    if rules.legacy:
        is_same_date &= ~is_after_last_full_second("trans_ts")
    return F.when(is_same_date, F.col("crib"))


def route_candidates(candidates: DataFrame, crib_index: CribRangeIndex) -> DataFrame:
    """Return one row per candidate, tenant and route to that tenant, with its `outcome`.

    A candidate is routed to the tenants of its `alarm_crib` as a no-drop or a cancelled no-drop,
    and to the tenants of its `booked_crib` as booked. Tenants are joined only at this step, so
    matching runs once even when tenants overlap.
    """
    routed = (
        candidates.selectExpr("*", "explode(array(true, false)) AS _by_alarm")
        .selectExpr(
            "*", "IF(_by_alarm, alarm_crib, booked_crib) AS _route", _OUTCOME_SQL
        )
        .where("_route IS NOT NULL")
    )
    return crib_index.covering(routed, "_route")


def label_candidates(
    candidates: DataFrame, crib_index: CribRangeIndex, list_twice: bool = False
) -> DataFrame:
    """Route candidates to tenants, preferring the alarm route when both reach the same tenant.

    The overlap is detected from the tenant's crib range, so merging the four outcomes needs no
    shuffle.

    Args:
        list_twice: Also list each no-drop as a delivered issue. A cancellation still gets a single
            outcome.
    """
    is_superseded = "NOT _by_alarm AND alarm_crib BETWEEN first_crib AND last_crib"
    if list_twice:
        is_superseded += " AND role = 'cancel'"
    return route_candidates(candidates, crib_index).where(
        f"({is_superseded}) IS NOT TRUE"
    )


def format_report_details(
    df: DataFrame, detail_cols: Collection[str], legacy: bool = False
) -> DataFrame:
    """Format the ledger columns in `detail_cols` for display in a report.

    Uses the station's crib, strips spaces from codes, and fills missing employee attributes with
    `NA`. This runs last because matching needs the raw keys.
    """
    format_attribute = _legacy_attribute if legacy else or_na
    formatters = {
        "crib": lambda _: F.col("station_crib"),
        "bin": strip_spaces,
        "item": strip_spaces,
        "employee_id": strip_spaces,
        "cost_center": format_attribute,
        "job_role": format_attribute,
    }
    return df.withColumns(
        {name: formatters[name](name) for name in detail_cols if name in formatters}
    )


def _legacy_attribute(name: str) -> Column:
    """Preserve spaces and nulls in delivered rows; strip spaces and fill nulls in all others."""
    delivered_value = F.expr(f"IF({name} = 'None', 'NA', {name})")
    return F.when(F.col("outcome") == DELIVERED, delivered_value).otherwise(
        or_na(strip_spaces(name))
    )
