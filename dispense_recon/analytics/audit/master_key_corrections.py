"""Fuzzy-match mistyped employee, item and bin codes to master data keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import units
from dispense_recon.functions.text import squash_key
from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.ledger import IS_CANCELLATION, IS_ISSUE
from dispense_recon.operators.ordered import first_per_group
from dispense_recon.operators.spelling import find_fuzzy_matches
from dispense_recon.operators.versions import current_versions
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import materialize

# Key kind -> (transaction column, master table, master key column).
KEY_KINDS = {
    "employee": ("issued_to", "employees", "employee_id"),
    "item": ("item", "inventory", "item"),
    "station": ("crib_bin", "stations", "crib_bin"),
}


def get_master_keys(tables: SourceTables) -> DataFrame:
    """Return each distinct non-null `key` in the master tables, with its `key_kind`."""
    key_dfs = (
        tables[table].select(F.lit(kind).alias("key_kind"), F.col(key).alias("key"))
        for kind, (_, table, key) in KEY_KINDS.items()
    )
    return reduce(DataFrame.union, key_dfs).dropna().distinct()


def unknown_keys(transactions: DataFrame, master_keys: DataFrame) -> DataFrame:
    """Return issue and cancellation keys not in `master_keys`, with the affected rows and units."""
    map_entries = ", ".join(
        f"'{kind}', {column}" for kind, (column, _, _) in KEY_KINDS.items()
    )
    return (
        transactions.where(f"{IS_ISSUE} OR {IS_CANCELLATION}")
        .selectExpr(f"explode(map({map_entries})) AS (key_kind, key)", "quantity")
        .where("key IS NOT NULL")
        .groupBy("key_kind", "key")
        .agg(F.count("*").alias("transaction_count"), F.sum(units()).alias("units"))
        .join(
            master_keys.withColumn("is_known", F.lit(True)), ["key_kind", "key"], "left"
        )
        .where("is_known IS NULL")
        .drop("is_known")
    )


def suggest_key_corrections(
    transactions: DataFrame, master_keys: DataFrame, max_distance: int = 1
) -> DataFrame:
    """Return each unknown key with the count and distance of the nearest master keys of its kind.

    The edit distance ignores spaces and ASCII case. A correction is proposed only if there is
    exactly one nearest master key and it is within `max_distance`.
    """
    unmatched_keys = materialize(
        unknown_keys(transactions, master_keys), "unknown-keys"
    )
    unmatched_keys, master_keys = (
        df.withColumn("text", squash_key("key")) for df in (unmatched_keys, master_keys)
    )
    spellings = master_keys.groupBy("key_kind", F.col("text").alias("known_text")).agg(
        F.count("*").alias("spellings"), F.min("key").alias("spelling")
    )
    fuzzy_matches = find_fuzzy_matches(
        unmatched_keys, master_keys, ["key_kind"], max_distance
    )
    matches_by_distance = (
        lookup_join(fuzzy_matches, spellings, ["key_kind", "known_text"])
        .groupBy("key_kind", "text", "distance")
        .agg(F.sum("spellings").alias("spellings"), F.min("spelling").alias("spelling"))
    )
    best_matches = first_per_group(
        matches_by_distance, ["key_kind", "text"], ["distance"], 1, "place"
    )
    return lookup_join(
        unmatched_keys, best_matches, ["key_kind", "text"], "left"
    ).selectExpr(
        "key_kind",
        "key AS unknown_key",
        "transaction_count",
        "units",
        "distance AS key_distance",
        "coalesce(spellings, 0) AS candidates",
        "IF(spellings = 1, spelling, NULL) AS proposed_key",
    )


def master_key_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Suggest the most likely master key for each unknown employee, item or bin code."""
    tables = SourceTables(spark, source)
    return suggest_key_corrections(
        current_versions(tables["crib_transactions"]), get_master_keys(tables)
    )
