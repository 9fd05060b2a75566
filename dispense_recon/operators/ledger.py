"""Build the ledger by joining transactions to the employee, item and station master tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispense_recon.functions.text import or_na
from dispense_recon.operators.joins import lookup_join

IS_ISSUE = "trans_type = 'ISSUE'"
IS_OPEN_ISSUE = f"({IS_ISSUE} AND status IS NULL)"
IS_CANCELLATION = "trans_type = 'CANCL'"
# The transactions that can appear in a report.
IS_REPORTABLE = f"({IS_OPEN_ISSUE} OR {IS_CANCELLATION})"


class MasterTables:
    """Master tables deduplicated by key. Joins use exact equality, and null keys never match."""

    def __init__(
        self, employees: DataFrame, inventory: DataFrame, stations: DataFrame
    ) -> None:
        self._items = inventory.selectExpr("item").distinct()
        self._employees = _deduplicate_by_key(
            employees, "employee_id", "cost_center", "job_role"
        )
        self._stations = _deduplicate_by_key(
            stations, "crib_bin", "crib AS station_crib", "bin"
        )

    def admit(self, transactions: DataFrame) -> DataFrame:
        """Filter to transactions with a timestamp and a known employee, item and bin; enrich them.

        `crib` comes from the transaction and `station_crib` from the station. Employee attributes
        are left raw and are cleaned at output time.
        """
        timestamped = transactions.where("trans_ts IS NOT NULL")
        # Employee attributes are free text, so join them last to carry them through one less shuffle.
        enriched = self.add_employee(
            self.add_station(self.keep_known_items(timestamped))
        )
        return enriched.selectExpr(
            "* EXCEPT (station_crib, bin)", "station_crib", "bin"
        )

    def keep_known_items(self, transactions: DataFrame) -> DataFrame:
        """Filter to transactions whose item is in the catalogue."""
        # Avoid a semi-join: Spark would push it below earlier joins that filter out most rows.
        return lookup_join(transactions, self._items, ["item"])

    def add_employee(self, transactions: DataFrame) -> DataFrame:
        """Inner join to employees, adding `employee_id`, `cost_center` and `job_role`."""
        renamed = transactions.withColumnRenamed("issued_to", "employee_id")
        return lookup_join(
            renamed.where("employee_id IS NOT NULL"), self._employees, ["employee_id"]
        )

    def add_station(self, transactions: DataFrame) -> DataFrame:
        """Inner join to stations, adding `station_crib` and `bin`."""
        return lookup_join(transactions, self._stations, ["crib_bin"])


def with_filled_attributes(ledger: DataFrame) -> DataFrame:
    """Fill missing cost centres and job roles with `NA` for output."""
    return ledger.withColumns(
        {name: or_na(name) for name in ("cost_center", "job_role")}
    )


def _deduplicate_by_key(master_df: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Keep one whole row per key, so duplicate master rows cannot fan out transactions."""
    deduplicated = master_df.groupBy(key).agg(
        F.expr(f"max(struct({', '.join(attributes)})) AS chosen")
    )
    return deduplicated.selectExpr(key, "chosen.*")
