"""Intervals during which a bin was out of stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.ordered import MAX_TRANS_NUMBER, with_running_aggregates
from dispense_recon.operators.stock import READING_ORDER, get_stock_readings
from dispense_recon.plans.reconciliation import Reconciliation


def stockout_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Return each bin's stockout intervals with the number of alarms raised during each."""
    recon = Reconciliation.read(spark, source)
    readings = get_stock_readings(recon.transactions, recon.tables["stations"])
    return find_stockouts(readings, recon.alarms)


def find_stockouts(readings: DataFrame, alarms: DataFrame) -> DataFrame:
    """Group consecutive out-of-stock readings into intervals with an end time and alarm count.

    This is a gaps-and-islands query: a bin's readings and alarms are merged into one timeline and
    split after every in-stock reading. Each segment holds one stockout, the reading that ends it,
    and the alarms in between. Only alarms that follow an out-of-stock reading are counted.
    """
    stock_levels = readings.selectExpr(
        "crib_bin", *READING_ORDER, "bin_qty <= 0 AS empty"
    )
    alarm_counts = (
        alarms.groupBy("crib_bin", F.col("event_ts").alias("trans_ts"))
        .agg(F.expr("count(*) AS alarms"))
        .withColumn("trans_number", F.lit(MAX_TRANS_NUMBER))
    )
    timeline = with_running_aggregates(
        stock_levels.unionByName(alarm_counts, allowMissingColumns=True),
        ["crib_bin"],
        [*READING_ORDER, "alarms"],
        sums={"stocked_so_far": F.expr("IF(NOT empty, 1, 0)")},
        maxima={
            "state": F.expr(
                "IF(alarms IS NULL, struct(trans_ts, trans_number, empty), NULL)"
            )
        },
    )
    return (
        timeline.where("alarms IS NULL OR state.empty")
        .groupBy("crib_bin", F.expr("stocked_so_far - IF(NOT empty, 1, 0) AS piece"))
        .agg(
            F.expr(
                "min(struct(trans_ts, trans_number)) FILTER (WHERE empty) AS opening"
            ),
            F.expr("min(trans_ts) FILTER (WHERE NOT empty) AS end_ts"),
            F.expr("count_if(empty) AS readings"),
            F.expr("coalesce(sum(alarms), 0) AS alarms"),
        )
        .where("readings > 0")
        .selectExpr(
            "crib_bin",
            "opening.trans_number AS first_number",
            "opening.trans_ts AS start_ts",
            "end_ts",
            "readings",
            "alarms",
        )
    )
