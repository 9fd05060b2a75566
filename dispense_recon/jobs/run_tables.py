"""Layouts of the tables that the daily job writes under `runs/`, queryable by run and tenant."""

from dispense_recon.functions.outcomes import TOTAL_COLUMNS
from dispense_recon.jobs.report import REPORT_TABLE
from dispense_recon.operators.totals import COUNTERS
from dispense_recon.sources.report_files import MANIFEST_ENTRY
from dispense_recon.sources.schemas import NOTIFICATION, REPORT, Schema
from dispense_recon.sources.store import TableLayout


def _build_run_layout(name: str, schema: Schema) -> TableLayout:
    columns = {
        "run_id": "bigint",
        "tenant_id": "bigint",
        "report_date": "date",
        **schema,
    }
    return TableLayout(
        name, columns, ("run_id",), ("tenant_id",), REPORT_TABLE.keep_together
    )


def _build_count_schema(*column_names: str) -> Schema:
    return dict.fromkeys(column_names, "bigint")


# `crib_bin` is not shown to tenants. It is needed to join a row back to its matched incident.
RUN_DETAILS = _build_run_layout("runs/details", {**REPORT, "crib_bin": "string"})
RUN_TOTALS = _build_run_layout(
    "runs/totals", _build_count_schema("report_rows", *TOTAL_COLUMNS.values())
)
RUN_COUNTERS = _build_run_layout(
    "runs/counters", _build_count_schema("incidents", *COUNTERS)
)
RUN_OUTBOX = _build_run_layout("runs/outbox", NOTIFICATION)
RUN_ATTACHMENTS = _build_run_layout(
    "runs/attachments",
    {
        **dict.fromkeys(("to_header", "subject", "file_name"), "string"),
        **MANIFEST_ENTRY,
    },
)
# Commit log: a run is recorded here only after all its other outputs are written.
FINISHED_RUNS = TableLayout(
    "runs/finished",
    {"run_id": "bigint", "run_ts": "timestamp_ntz", "report_date": "date"},
    partition_by=(),
    sort_by=("run_id",),
)
