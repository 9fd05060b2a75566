"""Prediction of each request's risk of a no-drop alarm, so that bins can be serviced in time.

Bins have persistently different failure rates, and they also jam for a few days at a time. The
logistic regression therefore uses the bin's long-term and recent alarm rates and the item's alarm
rate, all as of the end of the previous day. It also uses two features of the request itself: its
quantity, and whether its badge ID can be matched to an alarm.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.functions.times import interval_literal, time_bucket
from dispense_recon.operators.alarms import EMPLOYEE_BIN_KEY
from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.ledger import IS_ISSUE
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.sources.workspace import materialize

ALARM_DELAY = timedelta(seconds=60)

# Smooth alarm rates with a prior of one alarm in twenty requests to stabilize small samples.
_PRIOR_ALARMS, _PRIOR_REQUESTS = 1, 20
# Prior weight, in requests, that smooths a recent alarm rate toward the long-term rate.
_RECENT_PRIOR_REQUESTS = 5


def no_drop_risk_model(
    spark: SparkSession, source: str, cutoff: date = date(2024, 3, 25)
) -> DataFrame:
    """Predict the risk of a no-drop alarm for each request on or after `cutoff`."""
    recon = Reconciliation.read(spark, source)
    return score_risk(recon.ledger, recon.alarms, cutoff)


def score_risk(ledger: DataFrame, alarms: DataFrame, cutoff: date) -> DataFrame:
    """Train on issues before `cutoff` and return the predicted `risk` and outcome of the rest."""
    labeled_issues = label_issues(ledger.where(IS_ISSUE), alarms).selectExpr(
        "trans_number",
        "crib_bin",
        "item",
        "day",
        "units",
        "contains(employee_id, ' ') AS badge_has_space",
        "alarmed",
        "alarmed_that_day",
    )
    examples = materialize(labeled_issues, "examples")
    is_training = F.col("day") < cutoff
    num_requests, num_failures = (
        examples.where(is_training)
        .selectExpr("count(*)", "count_if(alarmed_that_day)")
        .first()
    )
    if 0 < num_failures < num_requests:
        materialized = materialize(with_features(examples), "features")
        features = materialized.withColumn("features", array_to_vector("features"))
        training = features.where(is_training).withColumn(
            "label", F.expr("DOUBLE(alarmed_that_day)")
        )
        model = LogisticRegression(regParam=1 / num_requests, maxIter=25, tol=1e-4).fit(
            training
        )
        scored = model.transform(features).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        base_rate = (num_failures + _PRIOR_ALARMS) / (num_requests + _PRIOR_REQUESTS)
        scored = examples.withColumn("risk", F.lit(base_rate))
    return scored.where(~is_training).select(
        "trans_number", "crib_bin", "alarmed", "risk"
    )


def label_issues(issues: DataFrame, alarms: DataFrame) -> DataFrame:
    """Add `day`, and set `alarmed` if the same employee and bin alarm within `ALARM_DELAY`.

    `alarmed_that_day` excludes alarms that fall just after midnight. It is the training label, so
    data from a later day never leaks into an earlier day's examples.

    Timestamps are bucketed into intervals of `ALARM_DELAY`. Only the last alarm in the issue's
    bucket and the first in the next bucket affect the label, so each issue joins to at most one
    row regardless of the number of alarms.
    """
    alarm_buckets = (
        alarms.withColumn("own_cell", time_bucket("event_ts", ALARM_DELAY))
        .selectExpr("*", "explode(array(own_cell, own_cell - 1)) AS cell")
        .groupBy(*EMPLOYEE_BIN_KEY, "cell")
        .agg(
            F.expr("max(event_ts) FILTER (WHERE cell = own_cell) AS last_here"),
            F.expr("min(event_ts) FILTER (WHERE cell < own_cell) AS first_next"),
        )
    )
    bucketed_issues = issues.withColumns(
        {"cell": time_bucket("trans_ts", ALARM_DELAY), "day": F.to_date("trans_ts")}
    )
    same_bucket_match = F.expr("last_here >= trans_ts")
    next_bucket_match = F.col("first_next") <= F.col("trans_ts") + interval_literal(
        ALARM_DELAY
    )
    labels = {
        "alarmed": (same_bucket_match | next_bucket_match).eqNullSafe(True),
        "alarmed_that_day": (
            same_bucket_match | next_bucket_match & F.expr("DATE(first_next) = day")
        ).eqNullSafe(True),
    }
    return lookup_join(
        bucketed_issues, alarm_buckets, [*EMPLOYEE_BIN_KEY, "cell"], "left"
    ).withColumns(labels)


def with_features(examples: DataFrame) -> DataFrame:
    """Add the `features` array, computed only from the example itself and from earlier days."""
    bin_rates = _historical_alarm_rates(examples, "crib_bin", recent_days=(2, 7))
    item_rates = _historical_alarm_rates(examples, "item")
    enriched = lookup_join(examples, bin_rates, ["crib_bin", "day"], "left")
    enriched = lookup_join(enriched, item_rates, ["item", "day"], "left")
    rate_columns = (*bin_rates.columns[2:], *item_rates.columns[2:])
    log_odds = [f"ln({rate} / greatest(1 - {rate}, 1e-6))" for rate in rate_columns]
    # Alarms identify the employee by a single word, so a badge ID with a space can never match.
    request_features = ["ln(greatest(units, 1))", "DOUBLE(badge_has_space)"]
    feature_array = F.expr(f"array({', '.join((*log_odds, *request_features))})")
    return enriched.withColumn("features", feature_array)


def _historical_alarm_rates(
    examples: DataFrame, key: str, recent_days: tuple[int, ...] = ()
) -> DataFrame:
    """Return smoothed alarm rates per key and day, over all earlier days and each recent window."""
    daily_counts = examples.groupBy(key, "day").agg(
        F.expr("count(*) AS requests"), F.expr("count_if(alarmed_that_day) AS alarms")
    )

    def build_rate_sql(
        days: int | str, prior_alarms: int | str, prior_requests: int
    ) -> str:
        window = f"PARTITION BY {key} ORDER BY day RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING"
        numerator = f"coalesce(sum(alarms) OVER ({window}), 0) + {prior_alarms}"
        return f"({numerator}) / (coalesce(sum(requests) OVER ({window}), 0) + {prior_requests})"

    overall_rate = build_rate_sql("UNBOUNDED", _PRIOR_ALARMS, _PRIOR_REQUESTS)
    recent_prior_alarms = f"{_RECENT_PRIOR_REQUESTS} * {overall_rate}"
    recent_rates = (
        f"{build_rate_sql(days, recent_prior_alarms, _RECENT_PRIOR_REQUESTS)} AS {key}_rate_{days}d"
        for days in recent_days
    )
    return daily_counts.selectExpr(
        key, "day", f"{overall_rate} AS {key}_rate", *recent_rates
    )
