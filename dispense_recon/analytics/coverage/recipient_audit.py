"""Find roster addresses that would cause undelivered or duplicate summary emails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.operators.notifications import with_recipients
from dispense_recon.plans.reconciliation import Reconciliation

# Deliberately permissive: requires one @, a dot after it, and no semicolons or whitespace.
_EMAIL_PATTERN = r"\A[^@; \t\r\n]+@[^@; \t\r\n]+\.[^@; \t\r\n]+\z"


def recipient_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return active tenants' email addresses that fail validation, each with its defect."""
    return audit_recipients(Reconciliation.read(spark, source).tenants)


def audit_recipients(tenants: DataFrame) -> DataFrame:
    """Return one row per invalid recipient list entry, with its 1-based `position`.

    `defect` is the first match among `no_recipients`, `empty`, `wrong_separator`, `malformed`,
    `repeated` (ignoring case and surrounding spaces) and `padded`.
    """
    entries = with_recipients(tenants).selectExpr(
        "tenant_id",
        "transform(recipients, entry -> lower(trim(entry))) AS addresses",
        "posexplode_outer(recipients) AS (index, recipient)",
    )
    address = F.expr("get(addresses, index)")
    defect = (
        F.when(address.isNull(), "no_recipients")
        .when(address == "", "empty")
        .when(address.contains(";"), "wrong_separator")
        .when(~address.rlike(_EMAIL_PATTERN), "malformed")
        .when(F.array_position("addresses", address) <= F.col("index"), "repeated")
        .when(F.expr("recipient != trim(recipient)"), "padded")
    )
    checked = entries.selectExpr("*", "index + 1 AS position").withColumn(
        "defect", defect
    )
    return checked.dropna(subset="defect").select(
        "tenant_id", "position", "recipient", "defect"
    )
