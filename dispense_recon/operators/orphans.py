"""Detection of orphaned issues and cancellations, which are excluded from the ledger."""

from pyspark.sql import DataFrame

from dispense_recon.functions.text import squash_key
from dispense_recon.operators.joins import with_match_flag
from dispense_recon.operators.ledger import IS_CANCELLATION, IS_ISSUE


def find_orphans(
    transactions: DataFrame,
    employees: DataFrame,
    inventory: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Return issues and cancellations with a null timestamp or an unknown key, flagged by defect.

    An orphan is `repairable` if it has a timestamp and its keys match the master data when spaces
    and case are ignored.
    """
    lookups = {
        "issued_to": employees.selectExpr("employee_id AS issued_to"),
        "item": inventory.select("item"),
        "crib_bin": stations.select("crib_bin"),
    }
    df = transactions.where(f"{IS_ISSUE} OR {IS_CANCELLATION}")
    for key, lookup_df in lookups.items():
        df = with_match_flag(df, lookup_df, [key], f"{key}_known")

    df = df.where(
        "trans_ts IS NULL OR NOT (issued_to_known AND item_known AND crib_bin_known)"
    )
    for key, lookup_df in lookups.items():
        normalized_key = {"squashed": squash_key(key)}
        df = with_match_flag(
            df.withColumns(normalized_key),
            lookup_df.withColumns(normalized_key),
            ["squashed"],
            f"{key}_near",
        )
    return df.selectExpr(
        "trans_number",
        "trans_type",
        *lookups,
        "quantity",
        "trans_ts IS NULL AS no_time",
        "NOT issued_to_known AS unknown_employee",
        "NOT item_known AS unknown_item",
        "NOT crib_bin_known AS unknown_station",
        "trans_ts IS NOT NULL AND issued_to_near AND item_near AND crib_bin_near AS repairable",
    )
