"""Build summary emails as rows for a downstream mailer. This module does not send email."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dispense_recon.functions.mail import (
    fill_template,
    find_missing_placeholders,
    report_name,
    format_subject,
)
from dispense_recon.functions.outcomes import TOTAL_COLUMNS
from dispense_recon.functions.text import escape_html

log = logging.getLogger(__name__)

DAILY_TEMPLATE = "daily"


def find_template(templates: DataFrame, name: str = DAILY_TEMPLATE) -> str | None:
    """Return the HTML of the named template, or None if it does not exist."""
    row = templates.where(F.col("template_name") == name).first()
    return row["html"] if row else None


def with_recipients(tenants: DataFrame) -> DataFrame:
    """Add `recipients` and `to_header` from `emails`, a comma-separated string or an array.

    Addresses are passed through from the roster unchanged; validation is left to the mailer.
    """
    is_array = isinstance(tenants.schema["emails"].dataType, ArrayType)
    addresses = F.col("emails") if is_array else F.split("emails", ",")
    return tenants.withColumn(
        "recipients", F.coalesce(addresses, F.array())
    ).withColumn("to_header", F.array_join("recipients", ","))


def compose_notifications(
    totals: DataFrame, tenants: DataFrame, template: str | None
) -> DataFrame:
    """Add the summary email fields to each row of daily tenant totals.

    If the template is missing or lacks any of the seven placeholders, `html_body` is null and a
    warning is logged instead of raising, since the reports are still useful on their own.
    """
    tenant_recipients = with_recipients(tenants).selectExpr(
        "tenant_id", "tenant_name", "recipients", "to_header"
    )
    report_date = F.col("report_date")
    return totals.join(tenant_recipients, "tenant_id").withColumns(
        {
            "subject": format_subject("tenant_name", report_date),
            "html_body": _render_html_body(template, report_date),
            "report_name": report_name(report_date),
        }
    )


def _render_html_body(template: str | None, report_date: Column) -> Column:
    values = {
        "tenant": escape_html(F.expr("coalesce(tenant_name, '')")),
        "day": report_date,
        "day2": report_date,
    }
    values |= {
        total_col.removesuffix("_qty"): F.col(total_col)
        for total_col in TOTAL_COLUMNS.values()
    }
    if missing := find_missing_placeholders(template or "", values):
        log.warning(
            "mails get no body: no template with the slots %s", ", ".join(missing)
        )
        return F.lit(None).cast("string")
    return fill_template(template, values)
