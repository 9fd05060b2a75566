"""Test that an incremental ledger refresh rewrites exactly the stale date partitions."""

from datetime import date

import pytest

from dispense_recon import Days, Reconciliation, SourceTables
from dispense_recon.jobs.ledger import (
    LEDGER_TABLE,
    LedgerReconciliation,
    refresh_ledger,
    run_ledger,
)
from dispense_recon.sources.store import StoredTable
from tests.building import at, list_data_files, issue, make_records
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.worked_example import TABLES

# The transaction number encodes the day and the employee.
ISSUES = [issue(day, f"2024-03-0{day} 08:00", f"E{day}") for day in range(1, 9)]
LATE_ARRIVAL = {"received_ts": at("2024-04-01")}


def march_days(*days: int) -> Days:
    return Days.of(date(2024, 3, day) for day in days)


def test_corrections_rewrite_old_and_new_date_partitions(
    spark, tables, output, tmp_path
):
    built_days = march_days(*range(1, 8))
    run_ledger(tables(crib_transactions=ISSUES), str(output), built_days)
    files_before = list_data_files(output / "ledger")
    late_rows = [
        issue(1, "2024-03-03 09:00", "E1", **LATE_ARRIVAL),
        issue(5, "2024-03-05 08:00", "E5", trans_ts=None, **LATE_ARRIVAL),
        issue(20, "2024-03-20 08:00", **LATE_ARRIVAL),
    ]
    updated_source = tables(crib_transactions=[*ISSUES, *late_rows])
    assert refresh_ledger(updated_source, str(output)) == march_days(1, 3, 5)
    changed_files = files_before ^ list_data_files(output / "ledger")
    assert {int(file.parent.name[-2:]) for file in changed_files} == {1, 3, 5}
    rebuilt_df = run_ledger(updated_source, str(tmp_path / "fresh"), built_days)
    assert_same_rows(LEDGER_TABLE.at(spark, str(output)).read(), rebuilt_df)
    assert not refresh_ledger(updated_source, str(output))


def test_master_data_change_survives_failed_refresh_and_rewrites_only_affected_days(
    spark, tables, output
):
    run_ledger(tables(crib_transactions=ISSUES), str(output))
    # E1 is deleted and E2 changes cost center. The second E6 row is dropped by deduplication.
    added_rows = make_records("employees", ("E2", "CC 99", None), ("E6", "CC 00", None))
    updated_source = tables(
        crib_transactions=ISSUES, employees=[*TABLES["employees"][2:], *added_rows]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(StoredTable, "replace", None)
        refresh_ledger(updated_source, str(output))
    assert refresh_ledger(updated_source, str(output)) == march_days(1, 2)
    stored_df = LEDGER_TABLE.at(spark, str(output)).read(march_days(1, 2))
    assert to_sorted_rows(stored_df, "trans_number", "cost_center") == [(2, "CC 99")]


@pytest.mark.parametrize("cutoff", ["1900-01-01", "2024-03-20"])
def test_incremental_refresh_matches_full_rebuild(
    spark, small_sample, tmp_path, cutoff
):
    source = SourceTables(spark, small_sample)
    output = str(tmp_path / "refreshed")
    initial_df = source["crib_transactions"].where(
        f"received_ts < TIMESTAMP_NTZ'{cutoff}'"
    )
    run_ledger(source.substituting(crib_transactions=initial_df), output)
    assert refresh_ledger(source, output)
    rebuilt_df = run_ledger(source, str(tmp_path / "at-once"))
    assert_same_rows(LEDGER_TABLE.at(spark, output).read(), rebuilt_df)


def test_burst_cuts_are_available_without_scanning_ledger(tables, output):
    burst = [issue(number, "2024-03-10 08:00") for number in range(10, 30_000)]
    source = tables(crib_transactions=[*ISSUES, *burst])
    for days in (march_days(2, 3, 4), march_days(9, 10, 11)):
        run_ledger(source, str(output), days)
    # Corrupt the data files so that any scan would fail.
    for file in list_data_files(output / "ledger"):
        file.write_bytes(b"not Parquet")
    normal_recon, burst_recon = (
        LedgerReconciliation(source, str(output), days=march_days(day))
        for day in (3, 10)
    )
    assert normal_recon.burst_cuts == []
    assert burst_recon.burst_cuts == Reconciliation(source).burst_cuts != []
