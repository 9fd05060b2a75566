"""Trace retries and cancellations back to their root transaction."""

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.operators.graphs import trace_to_roots
from dispense_recon.plans.reconciliation import Reconciliation


def transaction_chain_roots(spark: SparkSession, source: str) -> DataFrame:
    """Return the chain root and hop count for each transaction that references another."""
    transactions = Reconciliation.read(spark, source).transactions
    paths = trace_to_roots(
        transactions.selectExpr("trans_number AS node", "related_key AS parent")
    )
    return paths.selectExpr(
        "node AS trans_number", "ending", "root AS root_number", "hops"
    )
