"""Helpers for building small source tables. All test rows are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dispense_recon.sources.schemas import SOURCE_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_UPLOAD_DELAY = timedelta(minutes=1)

TEMPLATE = (
    "<p style='width: 100%'><tenant>?</tenant> <day></day>/<day2>\n</day2>: "
    "<delivered>0</delivered>, <no_drop>0</no_drop>, <cancelled_no_drop>0</cancelled_no_drop>, "
    "<cancelled_other>0</cancelled_other> for $1 a <day>day</day></p>"
)


def at(timestamp: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def log_row(timestamp: str | datetime, message: str | None, **overrides) -> dict:
    row = {
        "event_ts": at(timestamp),
        "message": message,
        "log_key": None,
        "program_name": "dispenser",
    }
    return {**row, "received_ts": at(timestamp) + _UPLOAD_DELAY, **overrides}


def alarm(
    timestamp: str | datetime, employee: str = "E1", crib_bin: str = "10-1", **overrides
) -> dict:
    message = f"No Drop detected on issue attempt by employee {employee} at {crib_bin}"
    return log_row(timestamp, message, **overrides)


def issue(
    number: int,
    timestamp: str | datetime,
    employee: str = "E1",
    crib_bin: str = "10-1",
    **overrides,
) -> dict:
    crib = crib_bin.partition("-")[0]
    return {
        "trans_number": number,
        "crib": int(crib) if crib.isdigit() else None,
        "crib_bin": crib_bin,
        "item": "MK02",
        "issued_to": employee,
        "trans_ts": at(timestamp),
        "quantity": 1,
        "trans_type": "ISSUE",
        "status": None,
        "bin_qty": 5,
        "related_key": None,
        "received_ts": at(timestamp) + _UPLOAD_DELAY,
        **overrides,
    }


def cancellation(*args, **overrides) -> dict:
    return issue(*args, **{"trans_type": "CANCL", "quantity": -1, **overrides})


def tenant(tenant_id: int, crib_spec: str | None, **overrides) -> dict:
    row = {
        "tenant_id": tenant_id,
        "tenant_name": f"Tenant {tenant_id}",
        "crib_spec": crib_spec,
    }
    return {
        **row,
        "emails": f"stores@tenant{tenant_id}.example",
        "inactive": 0,
        **overrides,
    }


def make_records(table_name: str, *rows: tuple) -> list[dict]:
    """Build source table records from tuples of values in schema order."""
    return [dict(zip(SOURCE_TABLES[table_name], row, strict=True)) for row in rows]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SOURCE_TABLES[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_source(directory: Path, **tables: list[dict]) -> str:
    """Write all source tables to a directory. Omitted tables are written empty."""
    for table_name in SOURCE_TABLES:
        write_table(
            directory / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(directory)


def list_data_files(directory: Path) -> set[Path]:
    """List the Spark part files under a directory. A rewritten file gets a new name."""
    return set(directory.rglob("part-*"))


def report_files(directory: Path) -> set[Path]:
    """List all files under a report directory, including hidden and partially written ones."""
    return {path for path in directory.rglob("*") if path.is_file()}
