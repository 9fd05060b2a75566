"""Steps that turn transaction versions into each tenant's ledger entries."""

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.functions import text
from dispense_recon.operators.alarms import EMPLOYEE_BIN_KEY
from dispense_recon.operators.ledger import IS_CANCELLATION, IS_OPEN_ISSUE
from dispense_recon.plans.reconciliation import Reconciliation


def dedupe_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate by transaction number, keeping the latest version."""
    return Reconciliation.read(spark, source).transactions


def join_employee(spark: SparkSession, source: str) -> DataFrame:
    """Return the transactions with a known employee, with that employee's raw attributes."""
    recon = Reconciliation.read(spark, source)
    joined = recon.masters.add_employee(recon.transactions)
    return joined.select("trans_number", "employee_id", "cost_center", "job_role")


def join_item_exists(spark: SparkSession, source: str) -> DataFrame:
    """Return the transactions whose item exists in the inventory table."""
    recon = Reconciliation.read(spark, source)
    matched = recon.masters.keep_known_items(recon.transactions)
    return matched.select("trans_number", "item")


def join_station(spark: SparkSession, source: str) -> DataFrame:
    """Return the transactions with a known bin, with both their own crib and the station's."""
    recon = Reconciliation.read(spark, source)
    joined = recon.masters.add_station(recon.transactions)
    return joined.select("trans_number", "crib_bin", "crib", "station_crib", "bin")


def open_issues(spark: SparkSession, source: str) -> DataFrame:
    """Return each tenant's issues without a status, by day, before matching."""
    return _select_bookings(Reconciliation.read(spark, source), IS_OPEN_ISSUE)


def day_cancellations(spark: SparkSession, source: str) -> DataFrame:
    """Return each tenant's cancellations of any status, by day, before matching."""
    return _select_bookings(Reconciliation.read(spark, source), IS_CANCELLATION)


def format_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return each ledger row's date, plus its date and timestamp as strings."""
    return Reconciliation.read(spark, source).ledger.selectExpr(
        "trans_number",
        "CAST(trans_ts AS DATE) AS trans_date",
        "CAST(CAST(trans_ts AS DATE) AS STRING) AS date_text",
        "CAST(trans_ts AS STRING) AS time_text",
    )


def strip_spaces(spark: SparkSession, source: str) -> DataFrame:
    """Return each ledger row's code columns with all spaces removed, as shown in reports."""
    code_columns = ("bin", "item", "employee_id", "trans_type")
    return Reconciliation.read(spark, source).ledger.select(
        "trans_number", *(text.strip_spaces(name).alias(name) for name in code_columns)
    )


def fill_missing_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Return each ledger row's cost centre and job role as reported, with `NA` if missing."""
    return Reconciliation.read(spark, source).ledger.select(
        "trans_number",
        *(text.or_na(name).alias(name) for name in ("cost_center", "job_role")),
    )


def abs_quantity(spark: SparkSession, source: str) -> DataFrame:
    """Return each ledger row's signed quantity and the units it contributes to totals."""
    return Reconciliation.read(spark, source).ledger.select(
        "trans_number", "quantity", "units"
    )


def _select_bookings(recon: Reconciliation, condition: str) -> DataFrame:
    return recon.scope.covering(recon.ledger.where(condition)).selectExpr(
        "tenant_id",
        "CAST(trans_ts AS DATE) AS report_date",
        *EMPLOYEE_BIN_KEY,
        "trans_number",
        "trans_ts",
        "quantity",
    )
