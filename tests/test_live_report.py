"""Test that a micro-batch rewrites only the (day, bucket) partitions of changed employee/bin pairs."""

from datetime import date
from pathlib import Path

import pytest

from dispense_recon import Days, Rules
from dispense_recon.jobs.report import read_report
from dispense_recon.streaming.cells import CellSet, Sharding
from dispense_recon.streaming.incremental_report_refresh import LiveReportTable
from tests.building import (
    alarm,
    at,
    cancellation,
    list_data_files,
    issue,
    tenant,
    write_table,
)
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.worked_example import DAY

EMPLOYEES = [f"E{number}" for number in range(1, 9)]
# One issue per employee on each of five days. The transaction number encodes the day and employee.
ISSUES = [
    issue(day * 10 + index, f"2024-03-{day:02} 08:00", employee)
    for day in range(8, 13)
    for index, employee in enumerate(EMPLOYEES, 1)
]


@pytest.fixture(scope="module")
def bucket_of(spark) -> dict[str, int]:
    pairs_df = spark.sql(
        f"SELECT explode(array{tuple(EMPLOYEES)}) AS badge, '10-1' AS crib_bin"
    )
    return dict(pairs_df.select("badge", Sharding().bucket("badge")).collect())


def get_file_cells(files: set[Path]) -> set[tuple[int, int]]:
    """Return the (day of month, bucket) partition of each file."""
    return {
        (int(file.parts[-3][-2:]), int(file.parts[-2].partition("=")[2]))
        for file in files
    }


def test_late_row_rewrites_only_affected_pair_buckets(spark, feeder, output, bucket_of):
    stream = feeder(LiveReportTable)
    stream.deliver(crib_transactions=ISSUES)

    def deliver_and_get_changed_cells(**feeds: list[dict]) -> set[tuple[int, int]]:
        files_before = list_data_files(output / "report")
        stream.deliver(**feeds)
        return get_file_cells(files_before ^ list_data_files(output / "report"))

    e1_bucket = bucket_of["E1"]
    assert deliver_and_get_changed_cells(event_log=[alarm("2024-03-10 08:00")]) == {
        (10, e1_bucket)
    }
    assert to_sorted_rows(
        stream.live.read().where("outcome = 'NAO QUEDA'"), "trans_number"
    ) == [(101,)]

    other_employee = next(
        employee for employee in EMPLOYEES if bucket_of[employee] != e1_bucket
    )
    correction = issue(
        101, "2024-03-10 08:00", other_employee, received_ts=at("2024-04-01")
    )
    expected_cells = {
        (day, bucket)
        for day in (9, 10, 11)
        for bucket in (e1_bucket, bucket_of[other_employee])
    }
    assert (
        deliver_and_get_changed_cells(crib_transactions=[correction]) == expected_cells
    )
    employee_by_transaction = {
        row["trans_number"]: row["issued_to"] for row in [*ISSUES, correction]
    }
    assert stream.rows("trans_number", "employee_id") == sorted(
        employee_by_transaction.items()
    )
    assert set(stream.rows("outcome")) == {("ENTREGUE",)}
    assert_same_rows(read_report(spark, str(output)), stream.live.read())


def test_read_only_cell_is_preserved_when_another_pair_changes_same_day(
    feeder, bucket_of
):
    stream = feeder(LiveReportTable)
    stream.deliver(crib_transactions=ISSUES, event_log=[alarm("2024-03-10 08:00")])
    other_employee = next(
        employee for employee in EMPLOYEES if bucket_of[employee] != bucket_of["E1"]
    )
    stream.deliver(
        event_log=[alarm("2024-03-09 08:00"), alarm("2024-03-10 08:00", other_employee)]
    )
    no_drops = to_sorted_rows(
        stream.live.read().where("outcome = 'NAO QUEDA'"), "report_date", "employee_id"
    )
    assert no_drops == [(date(2024, 3, 9), "E1"), (DAY, "E1"), (DAY, other_employee)]


def test_clears_emptied_bucket_and_respects_long_cancel_horizon(feeder):
    rules = Rules(cancel_horizon_hours=96)
    sharding = Sharding(pair_buckets=1000)
    stream = feeder(LiveReportTable, rules=rules, sharding=sharding)
    stream.deliver(
        event_log=[alarm("2024-03-10 08:00")],
        crib_transactions=[issue(1, "2024-03-10")],
    )
    stream.deliver(crib_transactions=[cancellation(2, "2024-03-13 23:00")])
    assert to_sorted_rows(
        stream.live.read().where(f"report_date = '{DAY}'"), "trans_number", "outcome"
    ) == [
        (1, "ENTREGUE"),
        (2, "CANCELADO POR NAO QUEDA"),
    ]
    stream.deliver(crib_transactions=[cancellation(2, "2024-03-13 23:30", "E2")])
    assert stream.rows("report_date", "employee_id", "outcome") == [
        (DAY, "E1", "NAO QUEDA"),
        (date(2024, 3, 13), "E2", "CANCELADO"),
    ]


def test_rebuild_applies_new_tenants_to_requested_days_and_rejects_bucket_count_change(
    feeder,
):
    stream = feeder(LiveReportTable)
    stream.deliver(crib_transactions=ISSUES)
    write_table(Path(stream.live.tables.path("tenants")), "tenants", [tenant(9, "10")])
    stream.live.rebuild(Days.of([DAY]))
    day_tenant_pairs = {
        (day.day, tenant_id)
        for day, tenant_id in stream.rows("report_date", "tenant_id")
    }
    assert day_tenant_pairs == {(8, 1), (9, 1), (10, 9), (11, 1), (12, 1)}

    resharded_stream = feeder(LiveReportTable, sharding=Sharding(pair_buckets=3))
    for action in (resharded_stream.live.rebuild, resharded_stream.deliver):
        with pytest.raises(ValueError, match="begun with pair_buckets=8"):
            action()


def test_widened_cells_stay_within_bucket_and_date_bounds():
    cells = CellSet.of([(DAY, 3)]) | CellSet.of([(date.min, 5)])
    assert cells.widened(1, 0) == cells | CellSet.of([(date(2024, 3, 9), 3)])
    assert cells.days == Days.of([DAY, date.min])
    assert (DAY, 5) not in cells and not CellSet.of([])


def test_small_cell_is_written_as_one_file_regardless_of_tenant_count(
    feeder, output, spark_settings
):
    stream = feeder(LiveReportTable)
    tenants = [tenant(number * 5000, "10") for number in range(20)]
    write_table(Path(stream.live.tables.path("tenants")), "tenants", tenants)
    with spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stream.deliver(crib_transactions=[issue(1, "2024-03-10 08:00")])
    assert stream.rows("tenant_id") == [(row["tenant_id"],) for row in tenants]
    assert len(list_data_files(output / "report")) == 1
