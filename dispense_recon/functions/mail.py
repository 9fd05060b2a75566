"""Column expressions for building the daily summary email."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tenants' email filters rely on this exact wording to identify the summary and its attachment.
SUBJECT_FORMAT = "RELATORIO ESPECIAL DE FLUXO - %s - %s"
REPORT_NAME_FORMAT = "RelatorioEspFluxo%s"


def format_subject(tenant_name: Column | str, report_date: Column) -> Column:
    """Format the subject line of a tenant's daily summary email."""
    name = F.coalesce(tenant_name, F.lit(""))
    return F.format_string(SUBJECT_FORMAT, name, report_date.cast("string"))


def report_name(report_date: Column) -> Column:
    """Return the attachment name for a day's detail report."""
    return F.format_string(REPORT_NAME_FORMAT, report_date.cast("string"))


def find_missing_placeholders(template: str, placeholders: Iterable[str]) -> list[str]:
    """Return the placeholders that have no `<name>...</name>` element in the template."""
    return [
        name for name in placeholders if _find_first_element(template, name) is None
    ]


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Replace each placeholder's first element, including its tags, with the corresponding value.

    The template is split once and concatenated with the values, so a value that looks like a
    placeholder or a format specifier is inserted literally. An element nested inside another
    placeholder's element is replaced along with the outer one.
    """
    if missing := find_missing_placeholders(template, values):
        raise ValueError(f"the template lacks the slots {', '.join(missing)}")
    elements = sorted(
        (*_find_first_element(template, name).span(), name) for name in values
    )
    segments, offset = [], 0
    for start, end, name in elements:
        if start >= offset:
            segments += [F.lit(template[offset:start]), values[name].cast("string")]
            offset = end
    return F.concat(*segments, F.lit(template[offset:]))


def _find_first_element(template: str, placeholder: str) -> re.Match[str] | None:
    tag = re.escape(placeholder)
    return re.search(f"<{tag}>.*?</{tag}>", template, re.DOTALL)
