"""The four transaction outcomes and their quantity aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome labels as they appear in tenant reports.
DELIVERED = "ENTREGUE"
NO_DROP = "NAO QUEDA"
CANCELLED_NO_DROP = "CANCELADO POR NAO QUEDA"
CANCELLED_OTHER = "CANCELADO"

IS_DELIVERED = f"outcome = '{DELIVERED}'"

# Maps each outcome to the name of its total column, in report sort order.
TOTAL_COLUMNS = {
    DELIVERED: "delivered_qty",
    NO_DROP: "no_drop_qty",
    CANCELLED_NO_DROP: "cancelled_no_drop_qty",
    CANCELLED_OTHER: "cancelled_other_qty",
}


def units(quantity_col: str = "quantity") -> Column:
    """Return the absolute transaction quantity, or 0 if it is null."""
    return F.expr(_abs_quantity_expr(quantity_col))


def sum_outcome_quantities(*outcomes: str) -> list[Column]:
    """Return a non-null sum of absolute quantities for each given outcome (default: all four)."""
    return [
        F.expr(
            f"coalesce(sum(IF(outcome = '{outcome}', {_abs_quantity_expr('quantity')}, 0)), 0) AS {total_col}"
        )
        for outcome, total_col in TOTAL_COLUMNS.items()
        if outcome in outcomes or not outcomes
    ]


def outcome_rank(outcome_col: str = "outcome") -> Column:
    """Return the outcome's 1-based position in the report sort order."""
    cases = " ".join(
        f"WHEN '{label}' THEN {rank}" for rank, label in enumerate(TOTAL_COLUMNS, 1)
    )
    return F.expr(f"CASE {outcome_col} {cases} END")


def outcome_from_rank(rank: Column) -> Column:
    """Map an `outcome_rank` value back to its label.

    Aggregating ranks lets Spark use hash aggregation; strings require sort-based aggregation.
    """
    return F.element_at(F.lit(list(TOTAL_COLUMNS)), rank)


def _abs_quantity_expr(quantity_col: str) -> str:
    return f"coalesce(abs(CAST({quantity_col} AS BIGINT)), 0)"
