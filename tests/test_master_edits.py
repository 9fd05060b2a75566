"""Test that tenant and master data changes rewrite only the affected live report partitions."""

from pathlib import Path

import pytest

from dispense_recon import Reconciliation
from dispense_recon.streaming.incremental_report_refresh import LiveReportTable
from tests.building import (
    alarm,
    list_data_files,
    issue,
    make_records,
    tenant,
    write_table,
)
from tests.comparing import assert_same_rows
from tests.worked_example import TABLES

FEEDS = {
    "crib_transactions": [
        issue(1, "2024-03-01 08:00", "E1"),
        issue(2, "2024-03-05 08:00", "E2"),
        issue(3, "2024-03-09 23:00", "NEW"),
        issue(4, "2024-03-15 08:00", "E4", item="GL 01"),
        issue(5, "2024-03-20 08:00", "E5", "20-1"),
        # The crib is null, so only the matching alarm links this row to a tenant.
        issue(6, "2024-03-25 08:00", "E6", "20-1", crib=None),
    ],
    "event_log": [
        alarm("2024-03-10 00:01", "NEW"),
        alarm("2024-03-25 08:01", "E6", "20-1"),
    ],
}
UPDATED_EMPLOYEES = [
    *make_records("employees", ("E1", "CC 99", None)),
    *TABLES["employees"][1:],
]


def overwrite_source_tables(
    live_table: LiveReportTable, **rows_by_table: list[dict]
) -> None:
    for name, rows in rows_by_table.items():
        write_table(Path(live_table.tables.path(name)), name, rows)


def test_batch_applies_master_data_changes_only_to_affected_days(
    feeder, tables, output
):
    stream = feeder(LiveReportTable)
    stream.deliver(**FEEDS)
    new_employees = make_records("employees", ("NEW", "CC 1", "Fitter"))
    updated_tables = {
        "employees": [*UPDATED_EMPLOYEES, *new_employees],
        "inventory": make_records("inventory", ("MK02",)),
    }
    overwrite_source_tables(stream.live, **updated_tables)
    files_before = list_data_files(output / "report")
    stream.deliver(event_log=[alarm("2024-03-30 08:00")])
    changed_files = files_before ^ list_data_files(output / "report")
    assert {int(file.parts[-3][-2:]) for file in changed_files} == {1, 9, 10, 15}
    assert_same_rows(
        stream.live.read(), Reconciliation(tables(**FEEDS, **updated_tables)).report()
    )
    assert not stream.live.follow_masters()


def test_reassigned_crib_range_refreshes_days_with_its_transactions_or_alarms(
    feeder, tables
):
    stream = feeder(LiveReportTable)
    stream.deliver(**FEEDS)
    renamed_tenants = [
        {**row, "tenant_name": "Other", "emails": None} for row in TABLES["tenants"]
    ]
    updated_tenants = [
        tenant(9, "20-21") if row["tenant_id"] == 2 else row for row in renamed_tenants
    ]
    overwrite_source_tables(
        stream.live, tenants=updated_tenants, employees=TABLES["employees"][::-1]
    )
    assert {day.day for day, _ in stream.live.follow_masters().members} == {
        19,
        20,
        21,
        25,
    }
    assert_same_rows(
        stream.live.read(),
        Reconciliation(tables(**FEEDS, tenants=updated_tenants)).report(),
    )


def test_reverting_change_after_failed_refresh_restores_report(feeder, tables):
    stream = feeder(LiveReportTable)
    stream.deliver(**FEEDS)
    overwrite_source_tables(stream.live, employees=UPDATED_EMPLOYEES)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(stream.live.masters, "settle", None)
        stream.live.follow_masters()
    assert any("99" in cost_center for (cost_center,) in stream.rows("cost_center"))
    overwrite_source_tables(stream.live, employees=TABLES["employees"])
    stream.live.follow_masters()
    assert_same_rows(stream.live.read(), Reconciliation(tables(**FEEDS)).report())
