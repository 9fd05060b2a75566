"""Market basket analysis to find items that belong in one kit or in adjacent bins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.baskets import count_co_occurrences
from dispense_recon.operators.ledger import IS_OPEN_ISSUE
from dispense_recon.plans.reconciliation import Reconciliation


def items_taken_together(spark: SparkSession, source: str) -> DataFrame:
    """Return item pairs that employees frequently withdraw on the same day."""
    return find_frequent_item_pairs(Reconciliation.read(spark, source).ledger)


def find_frequent_item_pairs(ledger: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return item pairs that co-occur in at least `min_baskets` employee-day baskets, fleet-wide.

    A `lift` above 1 means the items co-occur more often than expected by chance.
    """
    open_issues = ledger.where(IS_OPEN_ISSUE).withColumn("day", F.to_date("trans_ts"))
    return count_co_occurrences(open_issues, ["employee_id", "day"], min_baskets)
