"""One-to-one matching of alarms to cancellations, using each cancellation at most once.

In time order, each alarm of an employee-bin pair is matched to the earliest unmatched cancellation
on the same or the next day. Although this looks sequential, the only state carried between days is
the number of next-day cancellations already consumed, which can be derived from daily counts. That
carryover and an alarm's rank within its day identify its cancellation, so the match is an
equi-join on a unique key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.times import time_bucket
from dispense_recon.operators.alarms import EMPLOYEE_BIN_KEY
from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.ledger import IS_CANCELLATION
from dispense_recon.operators.ordered import (
    with_row_numbers,
    with_running_aggregates,
    choose_slice_width,
)
from dispense_recon.operators.ranges import expand_ranges
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.session import run_concurrently
from dispense_recon.sources.workspace import materialize

_PAIR_DAY_KEY = (*EMPLOYEE_BIN_KEY, "day")


def one_to_one_settlement(spark: SparkSession, source: str) -> DataFrame:
    """Return every alarm, numbered per employee-bin pair, with its matched cancellation, if any."""
    recon = Reconciliation.read(spark, source)
    return settle_one_to_one(recon.alarms, recon.ledger.where(IS_CANCELLATION))


def settle_one_to_one(alarms: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Match each alarm to the earliest unmatched cancellation on the same or the next day."""
    ranked_alarms, ranked_cancels = run_concurrently(
        alarms.sparkSession,
        lambda: materialize(_rank_alarms(alarms), "alarm-turns"),
        lambda: materialize(_rank_cancellations(cancellations), "cancellation-places"),
    )
    with_carryover = lookup_join(
        ranked_alarms,
        _compute_daily_carryover(ranked_alarms, ranked_cancels),
        _PAIR_DAY_KEY,
    )
    keyed_alarms = expand_ranges(
        with_carryover, "last_turn - copies + 1", "last_turn", "turn"
    ).selectExpr(
        *EMPLOYEE_BIN_KEY,
        "earlier_alarms + turn AS alarm_seq",
        "event_ts",
        "IF(turn <= free_cancels, day, day + 1) AS day",
        "IF(turn <= free_cancels, taken_cancels + turn, turn - free_cancels) AS place",
    )
    return keyed_alarms.join(
        ranked_cancels, [*_PAIR_DAY_KEY, "place"], "left"
    ).selectExpr(
        *EMPLOYEE_BIN_KEY,
        "alarm_seq",
        "event_ts",
        "trans_number AS cancel_number",
        "trans_ts AS cancel_ts",
    )


def _rank_alarms(alarms: DataFrame) -> DataFrame:
    """Count alarms per pair and timestamp (`copies`), with a daily running total (`last_turn`)."""
    alarm_counts = (
        alarms.withColumnRenamed("report_date", "day")
        .groupBy(*_PAIR_DAY_KEY, "event_ts")
        .agg(F.expr("count(*) AS copies"))
    )
    bucket = time_bucket("event_ts", choose_slice_width(alarms.sparkSession))
    return with_running_aggregates(
        alarm_counts, _PAIR_DAY_KEY, ["event_ts"], bucket, sums={"last_turn": "copies"}
    )


def _rank_cancellations(cancellations: DataFrame) -> DataFrame:
    """Add each cancellation's row number (`place`) within its employee-bin pair and day."""
    order_by = ["trans_ts", "trans_number"]
    with_day = cancellations.selectExpr(
        *EMPLOYEE_BIN_KEY, "CAST(trans_ts AS DATE) AS day", *order_by
    )
    return with_row_numbers(with_day, _PAIR_DAY_KEY, order_by, "place")


def _compute_daily_carryover(
    ranked_alarms: DataFrame, ranked_cancels: DataFrame
) -> DataFrame:
    """Count earlier alarms and consumed and available cancellations per pair and day.

    Consumed cancellations are those matched to the previous day's alarms. Nothing carries over a
    day without activity, so each streak of consecutive days is folded independently, in one pass.
    """
    daily_counts = (
        ranked_alarms.selectExpr(*_PAIR_DAY_KEY, "last_turn AS alarms", "0L AS cancels")
        .unionByName(
            ranked_cancels.selectExpr(
                *_PAIR_DAY_KEY, "0L AS alarms", "place AS cancels"
            )
        )
        .groupBy(*_PAIR_DAY_KEY)
        .agg(F.expr("max(alarms) AS alarms"), F.expr("max(cancels) AS cancels"))
    )
    partition_by = ", ".join(EMPLOYEE_BIN_KEY)
    streaks = (
        daily_counts.selectExpr(
            "*",
            f"sum(alarms) OVER (PARTITION BY {partition_by} ORDER BY day) - alarms AS earlier_alarms",
            f"day - row_number() OVER (PARTITION BY {partition_by} ORDER BY day) AS streak",
        )
        .groupBy(*EMPLOYEE_BIN_KEY, "streak")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(day, alarms, cancels, earlier_alarms))) days"
            )
        )
    )
    # For each day, count the previous day's alarms that still need a cancellation.
    carryover_sql = """
        aggregate(days, array(0L), (wanted, step) -> array_append(wanted, greatest(
            least(element_at(wanted, -1), step.cancels) + step.alarms - step.cancels, 0
        ))) AS wanted
    """
    return (
        streaks.selectExpr(*EMPLOYEE_BIN_KEY, "days", carryover_sql)
        .selectExpr(*EMPLOYEE_BIN_KEY, "inline(arrays_zip(days, wanted))")
        .where("days.alarms > 0")
        .selectExpr(
            *EMPLOYEE_BIN_KEY, "days.*", "least(wanted, days.cancels) AS taken_cancels"
        )
        .selectExpr(
            *_PAIR_DAY_KEY,
            "earlier_alarms",
            "taken_cancels",
            "cancels - taken_cancels AS free_cancels",
        )
    )
