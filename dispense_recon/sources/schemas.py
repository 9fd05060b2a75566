"""Schemas for the source tables, ledger, report and email notifications."""

from collections.abc import Mapping

Schema = Mapping[str, str]

EVENT_LOG: Schema = {
    "event_ts": "timestamp_ntz",
    "message": "string",
    "log_key": "bigint",
    "program_name": "string",
    "received_ts": "timestamp_ntz",
}

CRIB_TRANSACTIONS: Schema = {
    "trans_number": "bigint",
    "crib": "bigint",
    "crib_bin": "string",
    "item": "string",
    "issued_to": "string",
    "trans_ts": "timestamp_ntz",
    "quantity": "int",
    "trans_type": "string",
    "status": "string",
    "bin_qty": "int",
    "related_key": "bigint",
    "received_ts": "timestamp_ntz",
}

TENANTS: Schema = {
    "tenant_id": "bigint",
    "tenant_name": "string",
    "crib_spec": "string",
    "emails": "string",
    "inactive": "int",
}

# Tables that come from the dispensers' database.
DATABASE_TABLES: Mapping[str, Schema] = {
    "event_log": EVENT_LOG,
    "crib_transactions": CRIB_TRANSACTIONS,
    "employees": {
        "employee_id": "string",
        "cost_center": "string",
        "job_role": "string",
    },
    "inventory": {"item": "string"},
    "stations": {"crib_bin": "string", "crib": "bigint", "bin": "string"},
}

MASTER_TABLES = ("employees", "inventory", "stations")

SOURCE_TABLES: Mapping[str, Schema] = {
    **DATABASE_TABLES,
    "tenants": TENANTS,
    "report_runs": {"run_id": "bigint", "run_ts": "timestamp_ntz"},
    "mail_templates": {"template_name": "string", "html": "string"},
}

LEDGER: Schema = {
    "trans_number": "bigint",
    "crib": "bigint",
    "crib_bin": "string",
    "item": "string",
    "employee_id": "string",
    "trans_ts": "timestamp_ntz",
    "quantity": "int",
    "trans_type": "string",
    "status": "string",
    "bin_qty": "int",
    "station_crib": "bigint",
    "bin": "string",
    "cost_center": "string",
    "job_role": "string",
    "units": "bigint",
}

INCIDENT_KEY: Schema = {
    "report_date": "date",
    "employee_id": "string",
    "crib_bin": "string",
}

# Transaction columns included in a report.
TRANSACTION_DETAIL: Schema = {
    "trans_number": "bigint",
    "crib": "bigint",
    "bin": "string",
    "item": "string",
    "employee_id": "string",
    "trans_ts": "timestamp_ntz",
    "quantity": "int",
    "trans_type": "string",
    "cost_center": "string",
    "job_role": "string",
    "bin_qty": "int",
}

REPORT: Schema = {
    "tenant_id": "bigint",
    "report_date": "date",
    **TRANSACTION_DETAIL,
    "outcome": "string",
}

NOTIFICATION: Schema = {
    "tenant_id": "bigint",
    "report_date": "date",
    "recipients": "array<string>",
    "to_header": "string",
    "subject": "string",
    "html_body": "string",
    "report_name": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
