"""As-of join of alarms to issues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispense_recon.operators.alarms import INCIDENT
from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.ledger import IS_ISSUE, MasterTables
from dispense_recon.operators.matching import eligible_report_dates
from dispense_recon.operators.ordered import (
    MAX_TRANS_NUMBER,
    SplitPoint,
    with_running_aggregates,
    time_slices,
)
from dispense_recon.rules import Rules


def find_latest_issue_before(
    alarms: DataFrame,
    transactions: DataFrame,
    masters: MasterTables,
    rules: Rules,
    *columns: str,
    cuts: Sequence[SplitPoint] = (),
) -> DataFrame:
    """Count `alarms` per employee, bin and timestamp, with the latest ledger `issue` as of then.

    `issue` is a struct of `trans_ts`, `trans_number` and `columns`. It can have any status, and is
    null if there was no issue since the evening before the alarm.

    This as-of join avoids building alarm-issue pairs: both are unioned into one ordered timeline,
    and the latest issue is forward-filled. `cuts` are split points for bursts that have too many
    issues for one task.
    """
    alarm_counts = (
        alarms.groupBy(*INCIDENT, F.col("event_ts").alias("ts"))
        .agg(F.expr("count(*) AS alarms"))
        .withColumn("trans_number", F.lit(MAX_TRANS_NUMBER))
    )
    candidates = transactions.where(IS_ISSUE).withColumns(
        {
            "employee_id": F.col("issued_to"),
            "report_date": F.explode(eligible_report_dates(rules)),
        }
    )
    joined_candidates = lookup_join(
        candidates.drop("issued_to"), alarms.select(*INCIDENT).distinct(), INCIDENT
    )
    fields = ", ".join(("trans_ts", "trans_number", *columns))
    issues = masters.admit(joined_candidates).selectExpr(
        *INCIDENT, "trans_ts AS ts", "trans_number", f"struct({fields}) AS issue"
    )
    timeline = issues.unionByName(alarm_counts, allowMissingColumns=True)
    order_cols = ["ts", "trans_number", "alarms"]
    slices = time_slices(timeline, "ts", cuts)
    return (
        with_running_aggregates(
            timeline, INCIDENT, order_cols, slices, maxima={"issue": "issue"}
        )
        .where("alarms IS NOT NULL")
        .selectExpr(*INCIDENT, "ts AS event_ts", "alarms", "issue")
    )
