"""Match incidents to transactions with the same employee and bin.

For an incident on day D:

1. Each cancellation from the start of D up to the horizon offsets one of its alarms.
2. The remaining alarms are *pending*.
3. The *candidate issues* (counted in `candidates`) are the open issues of D or, only if D has none,
   those of the previous evening.
4. The earliest candidate issues, one per pending alarm, are the no-drops.

To avoid comparing each incident with the full history of its employee and bin, each transaction is
exploded into one *match candidate* per eligible report date. An equi-join on the incident key then
gives the *joined candidates*. These are usually about a tenth of the rows, and only they are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispense_recon.functions.outcomes import CANCELLED_NO_DROP, NO_DROP
from dispense_recon.functions.times import is_after_last_full_second
from dispense_recon.operators.alarms import INCIDENT, EMPLOYEE_BIN_KEY
from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.ledger import IS_CANCELLATION, IS_REPORTABLE
from dispense_recon.operators.ordered import (
    SLICE_COLUMN,
    SplitPoint,
    partition_into_slices,
    time_slices,
)
from dispense_recon.rules import Rules

_ROLE_SQL = f"""
    CASE WHEN {IS_CANCELLATION} THEN 'cancel'
         WHEN CAST(trans_ts AS DATE) = report_date THEN 'day'
         ELSE 'evening' END
"""

_VERDICT_SQL = """
    CASE WHEN role = 'cancel' THEN 'cancellation'
         WHEN candidate_rank IS NULL THEN 'evening_ignored'
         WHEN candidate_rank <= pending THEN 'chosen'
         ELSE 'spare' END
"""


def eligible_report_dates(rules: Rules, cancel_dates_sql: str | None = None) -> Column:
    """Return the array of report dates that an issue or cancellation is eligible for.

    Args:
        cancel_dates_sql: SQL expression for a cancellation's dates, overriding the horizon.
    """
    trans_date = "CAST(trans_ts AS DATE)"
    if cancel_dates_sql is None:
        if rules.cancel_horizon_hours is None:
            raise ValueError("this job needs a finite cancel_horizon_hours")
        exclusive_start = (
            f"CAST(trans_ts - INTERVAL {rules.cancel_horizon_hours} HOURS AS DATE)"
        )
        cancel_dates_sql = f"sequence({exclusive_start} + 1, {trans_date})"
    end_date = f"CAST(trans_ts + INTERVAL {rules.lookback_hours} HOURS AS DATE)"
    return F.expr(
        f"IF({IS_CANCELLATION}, {cancel_dates_sql}, sequence({trans_date}, {end_date}))"
    )


def can_span_report_dates(rules: Rules) -> Column:
    """Return whether an issue or cancellation is eligible for more than one report date."""
    return F.size(eligible_report_dates(rules)) > 1


def expand_to_report_dates(
    transactions: DataFrame, dates: Column, rules: Rules
) -> DataFrame:
    """Explode open issues and cancellations into one row per `report_date` in `dates`.

    Adds `role`: `cancel`, `day` for an issue on that date, or `evening` for one on the day before.
    """
    candidates = (
        transactions.where(IS_REPORTABLE)
        .withColumn("report_date", F.explode(dates))
        .selectExpr("* EXCEPT (status)", f"{_ROLE_SQL} AS role")
    )
    if rules.legacy:
        return candidates.where(
            ~(F.expr("role = 'day'") & is_after_last_full_second("trans_ts"))
        )
    return candidates


def generate_match_candidates(
    transactions: DataFrame, incidents: DataFrame, rules: Rules
) -> DataFrame:
    """Expand open issues and cancellations to the report dates that the rules allow.

    Without a horizon a cancellation could match any earlier date, so earlier dates are limited to
    those with an incident for its employee and bin. The number of calendar days bounds that array.
    """
    if rules.cancel_horizon_hours is not None:
        return expand_to_report_dates(transactions, eligible_report_dates(rules), rules)
    incident_days = incidents.groupBy(*EMPLOYEE_BIN_KEY).agg(
        F.collect_set("report_date").alias("_days")
    )
    earlier_dates = (
        "filter(coalesce(_days, array()), day -> day < CAST(trans_ts AS DATE))"
    )
    dates = eligible_report_dates(
        rules, f"array_append({earlier_dates}, CAST(trans_ts AS DATE))"
    )
    return expand_to_report_dates(
        lookup_join(transactions, incident_days, EMPLOYEE_BIN_KEY, "left"), dates, rules
    ).drop("_days")


def aggregate_candidates(
    incidents: DataFrame,
    joined_candidates: DataFrame,
    key: Sequence[str],
    *agg_exprs: str,
) -> DataFrame:
    """Compute SQL aggregates over each incident's candidates, keeping incidents that have none."""
    passthrough_exprs = (
        f"max({column}) AS {column}"
        for column in incidents.columns
        if column not in key
    )
    combined = joined_candidates.unionByName(incidents, allowMissingColumns=True)
    return combined.groupBy(*key).agg(*map(F.expr, (*passthrough_exprs, *agg_exprs)))


def compute_incident_balances(
    incidents: DataFrame, joined_candidates: DataFrame, key: Sequence[str] = INCIDENT
) -> DataFrame:
    """Reconcile each incident's alarm count against its cancellations and candidate issues.

    Counting needs no sort, so this is a single aggregation with map-side partial aggregation.
    """
    counts = aggregate_candidates(
        incidents,
        joined_candidates,
        key,
        "count_if(role = 'cancel') AS cancels",
        "count_if(role = 'day') AS day_issues",
        "count_if(role = 'evening') AS evening_issues",
        "min(trans_ts) FILTER (WHERE role = 'cancel') AS first_cancel_ts",
    )
    return with_balance_counters(counts)


def balance_from_report(
    incidents: DataFrame, report: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Derive each incident's five counters from a report that includes the `key` columns.

    A report lists every cancellation and issue matched to an incident, so matching does not need to
    be rerun and the counters are always consistent with the report.
    """
    counts = aggregate_candidates(
        incidents.select(*key, "alarms"),
        report.where(F.col("outcome").isin(CANCELLED_NO_DROP, NO_DROP)).select(
            *key, "outcome"
        ),
        key,
        f"count_if(outcome = '{CANCELLED_NO_DROP}') AS cancels",
        f"count_if(outcome = '{NO_DROP}') AS matched",
    )
    return counts.selectExpr(
        "*", "greatest(alarms - cancels, 0) AS pending"
    ).selectExpr("*", "pending - matched AS unmatched")


def with_balance_counters(counts: DataFrame) -> DataFrame:
    """Derive an incident's balance from `alarms`, `cancels`, `day_issues` and `evening_issues`."""
    return counts.selectExpr(
        "* EXCEPT (day_issues, evening_issues)",
        "greatest(alarms - cancels, 0) AS pending",
        "greatest(cancels - alarms, 0) AS excess_cancels",
        "IF(day_issues > 0, day_issues, evening_issues) AS candidates",
    ).selectExpr(
        "*",
        "least(pending, candidates) AS matched",
        "greatest(pending - candidates, 0) AS unmatched",
    )


def rank_candidates(
    joined_candidates: DataFrame,
    key: Sequence[str] = INCIDENT,
    cuts: Sequence[SplitPoint] = (),
) -> DataFrame:
    """Rank and classify the candidates joined to each incident.

    Adds `verdict` (`cancellation`, `chosen`, `spare` or `evening_ignored`), `candidate_rank`, and
    the incident's `pending` and `candidates` counts.

    A shared badge at a busy bin can skew a large share of a day's issues into one incident, so rows
    are numbered within time slices and only the slice sizes go through a per-incident window.
    `cuts` are split points for bursts that have too many rows for one slice.
    """
    group_cols = [
        *EMPLOYEE_BIN_KEY,
        *(column for column in key if column not in EMPLOYEE_BIN_KEY),
        "role",
    ]
    slices = time_slices(joined_candidates, cuts=cuts)
    sliced, slice_window = partition_into_slices(
        joined_candidates, group_cols, ["trans_ts", "trans_number"], slices
    )
    numbered = sliced.withColumn("_position", F.row_number().over(slice_window))
    slice_sizes = numbered.groupBy(*group_cols, SLICE_COLUMN).agg(
        F.expr("max(_position) AS size"), F.expr("max(alarms) AS alarms")
    )
    return (
        numbered.join(
            _compute_slice_offsets(slice_sizes, key),
            [*group_cols, SLICE_COLUMN],
            "left",
        )
        .selectExpr("*", "_candidates_before + _position AS candidate_rank")
        .selectExpr(
            f"* EXCEPT ({SLICE_COLUMN}, _position, _candidates_before)",
            f"{_VERDICT_SQL} AS verdict",
        )
    )


def _compute_slice_offsets(slice_sizes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each slice's incident totals and the number of candidate issues in earlier slices."""
    incident_window = f"PARTITION BY {', '.join(key)} ORDER BY {SLICE_COLUMN}, role"

    def role_count_sql(role: str, frame_end: str = "UNBOUNDED FOLLOWING") -> str:
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"sum(IF(role = '{role}', size, 0)) OVER ({incident_window} {frame})"

    counts = slice_sizes.selectExpr(
        "*",
        f"{role_count_sql('cancel')} AS cancels",
        f"{role_count_sql('day')} AS day_issues",
        f"{role_count_sql('evening')} AS evening_issues",
        f"{role_count_sql('day', 'CURRENT ROW')} - size AS day_before",
        f"{role_count_sql('evening', 'CURRENT ROW')} - size AS evening_before",
    )
    offset_sql = """
        CASE WHEN role = 'day' THEN day_before
             WHEN role = 'evening' AND day_issues = 0 THEN evening_before END
    """
    return with_balance_counters(
        counts.withColumn("_candidates_before", F.expr(offset_sql))
    ).selectExpr(
        *key, "role", SLICE_COLUMN, "pending", "candidates", "_candidates_before"
    )
