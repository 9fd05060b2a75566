"""Forecast of next week's demand per tenant and item, used to plan refills.

Most items are issued too rarely to estimate their own weekly seasonality, but all items at a site
share the same shift schedule. The forecast therefore distributes each item's average weekly demand
across the week using the tenant's day-of-week request distribution.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.days import Days
from dispense_recon.operators.joins import lookup_join, cross_join_calendar
from dispense_recon.operators.ledger import IS_OPEN_ISSUE
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.workspace import materialize

# Prior weight, in requests, that smooths a tenant's seasonality toward the fleet-wide seasonality.
_PRIOR_REQUESTS = 200


def item_demand_forecast(
    spark: SparkSession, source: str, cutoff: date = date(2024, 3, 25)
) -> DataFrame:
    """Forecast daily demand per tenant and item for the week starting at `cutoff`."""
    return forecast_week(SourceTables(spark, source), cutoff)


def forecast_week(
    tables: SourceTables, cutoff: date, history_weeks: int = 4
) -> DataFrame:
    """Forecast the seven days starting at `cutoff` from the preceding `history_weeks` weeks.

    `actual_qty` and the flat daily average `baseline_qty` are included for evaluation. Items with
    no demand in the history get no forecast.
    """
    days = Days.between(
        cutoff - timedelta(weeks=history_weeks), cutoff + timedelta(days=6)
    )
    demand = materialize(_daily_demand(Reconciliation(tables, days=days)), "demand")
    history = demand.where(F.col("day") < cutoff)
    average_demand = (
        history.groupBy("tenant_id", "item")
        .agg(
            F.expr(f"sum(qty) / {7 * history_weeks} AS baseline_qty"),
            F.expr(f"sum(qty) / {history_weeks} AS weekly_qty"),
        )
        .where("baseline_qty > 0")
    )
    actuals = demand.where(F.col("day") >= cutoff).select(
        "tenant_id", "item", "day", "qty"
    )
    return (
        lookup_join(average_demand, _weekday_shares(history, cutoff), ["tenant_id"])
        .join(actuals, ["tenant_id", "item", "day"], "left")
        .selectExpr(
            "tenant_id",
            "item",
            "day AS forecast_date",
            "coalesce(qty, 0) AS actual_qty",
            "baseline_qty",
            "weekly_qty * share AS forecast_qty",
        )
    )


def _daily_demand(recon: Reconciliation) -> DataFrame:
    issues = recon.ledger.where(IS_OPEN_ISSUE).where(recon.days.has_time("trans_ts"))
    return (
        recon.scope.covering(issues)
        .groupBy("tenant_id", "item", F.to_date("trans_ts").alias("day"))
        .agg(F.expr("count(*) AS requests"), F.expr("sum(units) AS qty"))
    )


def _weekday_shares(history: DataFrame, cutoff: date) -> DataFrame:
    """Return the expected `share` of weekly requests per tenant and `day` of the forecast week."""
    day_offset_sql = f"pmod(datediff(day, DATE'{cutoff}'), 7)"
    weekday_sums_sql = ", ".join(
        f"sum(IF({day_offset_sql} = {offset}, requests, 0))" for offset in range(7)
    )
    seasonality_sql = (
        f"struct(array({weekday_sums_sql}) AS by_day, sum(requests) AS total)"
    )
    tenant_seasonality = history.groupBy("tenant_id").agg(
        F.expr(f"{seasonality_sql} AS own")
    )
    prior_sql = f"{_PRIOR_REQUESTS} * fleet.by_day[place] / fleet.total"
    return (
        cross_join_calendar(
            tenant_seasonality, history.selectExpr(f"{seasonality_sql} AS fleet")
        )
        .selectExpr("*", "explode(sequence(0, 6)) AS place")
        .selectExpr(
            "tenant_id",
            f"DATE'{cutoff}' + place AS day",
            f"(own.by_day[place] + {prior_sql}) / (own.total + {_PRIOR_REQUESTS}) AS share",
        )
    )
