"""Data quality checks on the source tables before a report run."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.ledger import IS_CANCELLATION, IS_ISSUE
from dispense_recon.operators.versions import current_versions
from dispense_recon.sources.schemas import DATABASE_TABLES
from dispense_recon.sources.tables import SourceTables

# Each rule evaluates to the failure count for one row, which represents `copies` source rows.
_LOG_RULES = {
    "null_time": "IF(event_ts IS NULL, copies, 0)",
    "null_message": "IF(message IS NULL, copies, 0)",
    "repeated_row": "copies - 1",
}
_TRANSACTION_RULES = {
    "null_time": "trans_ts IS NULL",
    "null_crib": "crib IS NULL",
    "null_quantity": "quantity IS NULL",
    "wrong_sign": f"({IS_ISSUE} AND quantity < 0) OR ({IS_CANCELLATION} AND quantity > 0)",
}
_KEY_RULES = {"repeated_key": "copies - 1"}
_MASTER_RULES = {**_KEY_RULES, "conflicting_key": "variants > 1"}


def source_validation(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of checked rows and failures per source table and rule.

    Raises `SchemaError` if a table is missing a declared column or has the wrong column type.
    """
    tables = SourceTables(spark, source).checked(*DATABASE_TABLES)
    current_transactions = current_versions(tables["crib_transactions"]).withColumn(
        "copies", F.lit(1)
    )
    failure_counts = [
        _count_rule_failures(
            "event_log", _count_row_copies(tables["event_log"]), _LOG_RULES
        ),
        _count_rule_failures(
            "crib_transactions", current_transactions, _TRANSACTION_RULES
        ),
        _count_rule_failures(
            "employees", _count_key_variants(tables["employees"]), _MASTER_RULES
        ),
        _count_rule_failures(
            "inventory", _count_key_variants(tables["inventory"]), _KEY_RULES
        ),
        _count_rule_failures(
            "stations", _count_key_variants(tables["stations"]), _MASTER_RULES
        ),
    ]
    return reduce(DataFrame.unionByName, failure_counts)


def _count_row_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))


def _count_key_variants(master_df: DataFrame) -> DataFrame:
    by_key = _count_row_copies(master_df).groupBy(master_df.columns[0])
    return by_key.agg(F.expr("sum(copies) AS copies"), F.expr("count(*) AS variants"))


def _count_rule_failures(
    table_name: str, df: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    """Evaluate all of a table's rules in a single pass and return one row per rule."""
    totals = df.selectExpr(
        "coalesce(sum(copies), 0) AS checked_rows",
        *(
            f"coalesce(sum(CAST({rule} AS BIGINT)), 0) AS {name}"
            for name, rule in rules.items()
        ),
    )
    return totals.unpivot(
        "checked_rows", list(rules), "rule_name", "failures"
    ).selectExpr(
        f"'{table_name}' AS table_name", "rule_name", "checked_rows", "failures"
    )
