"""Test that live tables apply late rows and converge regardless of arrival order or restarts."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from dispense_recon import Rules, SourceTables
from dispense_recon.sources.store import StoredTable, TableLayout
from dispense_recon.streaming.event_log_archive import (
    LogArchive,
    compute_control_totals,
)
from dispense_recon.streaming.incremental_report_refresh import LiveReportTable
from dispense_recon.streaming.journals import Journal
from dispense_recon.streaming.stream_alarm_issue_pairs import AlarmIssuePairs
from dispense_recon.streaming.stream_hourly_units import HourlyUnits
from dispense_recon.streaming.stream_incident_counts import IncidentCounts
from dispense_recon.streaming.stream_jam_bursts import JamBursts
from dispense_recon.streaming.stream_uncancelled_alarms import UncancelledAlarms
from dispense_recon.streaming.transaction_history import (
    TransactionHistory,
    transactions_as_of,
)
from dispense_recon.streaming.transaction_upsert import CurrentTransactions
from tests.awkward import generate_edge_case_tables
from tests.building import (
    alarm,
    at,
    cancellation,
    list_data_files,
    issue,
    log_row,
    write_table,
)
from tests.comparing import assert_same_rows, to_sorted_rows, run_spec
from tests.feeding import StreamFeeder

SPECS = {
    LiveReportTable: "incremental_report_refresh",
    CurrentTransactions: "transaction_upsert",
    TransactionHistory: "transaction_history",
    LogArchive: "event_log_archive",
    IncidentCounts: "stream_incident_counts",
    HourlyUnits: "stream_hourly_units",
    AlarmIssuePairs: "stream_alarm_issue_pairs",
    UncancelledAlarms: "stream_uncancelled_alarms",
    JamBursts: "stream_jam_bursts",
}


@pytest.mark.parametrize("kind", SPECS)
def test_out_of_order_arrival_and_restart_do_not_change_result(feeder, awkward, kind):
    tables = generate_edge_case_tables()
    stream = feeder(kind, awkward)
    for feed in kind.feeds:
        random.Random(6).shuffle(tables[feed])
    first_batch, second_batch, third_batch = (
        {feed: tables[feed][n::3] for feed in kind.feeds} for n in range(3)
    )

    def fail_before_commit(batch_df, batch_id):
        kind.apply(stream.live, batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    stream.deliver(**first_batch)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stream.live, "apply", fail_before_commit)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            stream.deliver(**second_batch)
    stream.deliver(**third_batch)
    result_df = (
        compute_control_totals(stream.live.read())
        if kind is LogArchive
        else stream.live.read()
    )
    assert_same_rows(result_df, run_spec(SPECS[kind], awkward))


def test_report_applies_late_rows_without_rewriting_other_days(feeder, tmp_path):
    stream = feeder(LiveReportTable)
    columns = ("report_date", "trans_number", "outcome")
    old_row = (date(2024, 3, 1), 1, "ENTREGUE")
    stream.deliver(
        crib_transactions=[issue(1, "2024-03-01 08:00"), issue(2, "2024-03-10 08:00")]
    )
    old_files = list_data_files(
        tmp_path / "output" / "report" / "report_date=2024-03-01"
    )

    stream.deliver(
        event_log=[alarm("2024-03-10 08:00"), log_row("2024-03-10", "No Drop detected")]
    )
    assert stream.rows(*columns) == [old_row, (date(2024, 3, 10), 2, "NAO QUEDA")]
    assert to_sorted_rows(stream.live.rejected_alarms.read(), "reason") == [
        ("too_short",)
    ]

    stream.deliver(crib_transactions=[issue(2, "2024-03-20 08:00")])
    assert stream.rows(*columns) == [old_row, (date(2024, 3, 20), 2, "ENTREGUE")]
    assert old_files and old_files <= list_data_files(tmp_path / "output")


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (CurrentTransactions, {"block=0", "block=4100"}),
        (HourlyUnits, {"block=0", "block=4100", "day=2024-03-01", "day=2024-03-20"}),
    ],
)
def test_batch_correcting_old_row_reads_only_affected_partitions(
    feeder, kind, expected
):
    stream, scanned_dirs = feeder(kind), []
    for day in range(1, 6):
        stream.deliver(
            crib_transactions=[issue((day - 1) * 100_000, f"2024-03-0{day} 08:00")]
        )
    batch = [issue(0, "2024-03-20 08:00"), issue(410_000_000, "2024-03-20 09:00")]
    with pytest.MonkeyPatch.context() as patch:
        original_read = StoredTable.read_folders
        patch.setattr(
            StoredTable,
            "read_folders",
            lambda *args: scanned_dirs.extend(args[1]) or original_read(*args),
        )
        stream.deliver(crib_transactions=batch)
    assert {path.partition("/")[0] for path in scanned_dirs} == expected
    assert len(stream.rows()) == 6


def test_journal_compacts_old_batches_without_loss_or_duplicates(spark, tmp_path):
    layout = TableLayout(
        "rows", {"number": "bigint", "part": "bigint"}, ("part",), ("number",)
    )
    journal = Journal(spark, str(tmp_path), layout)
    journal.fan_in = 2
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 8, 9, 10):
        batch_df = spark.sql(
            f"SELECT {batch_id}L AS number, explode(array(0L, {batch_id % 5 + 1})) AS part"
        )
        assert sorted(journal.add(batch_df, batch_id)) == [0, batch_id % 5 + 1]
    assert to_sorted_rows(journal.read(), "number", "batch_id") == sorted(
        [(n, n) for n in range(11)] * 2
    )
    active_segments = {
        Path(file).parent.name for file in journal.read([0]).inputFiles()
    }
    assert active_segments == {"batches=0-7", "batches=8-9", "batches=10-10"}


@pytest.mark.parametrize("kind", [LiveReportTable, UncancelledAlarms])
def test_requires_bounded_cancel_horizon(spark, example, tmp_path, kind):
    with pytest.raises(ValueError, match="horizon"):
        kind(
            SourceTables(spark, example),
            str(tmp_path),
            Rules(cancel_horizon_hours=None),
        )


def test_running_stream_respects_max_files_per_batch(feeder, tmp_path):
    live_table = feeder(IncidentCounts).live
    for name in "ab":
        file = tmp_path / "in" / "event_log" / f"{name}.parquet"
        write_table(file, "event_log", [alarm("2024-03-10 08:00")])
    query = live_table.start(
        str(tmp_path / "in"), every="1 second", max_files_per_batch=1
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert to_sorted_rows(live_table.read(), "tenant_id", "alarms") == [(1, 2)]
    journal_segments = {
        file.parent.name for file in list_data_files(tmp_path / "output" / "state")
    }
    assert journal_segments == {"batches=0-0", "batches=1-1"}


def test_replay_rejects_input_directory_already_in_use(tables, output, tmp_path):
    stream = StreamFeeder(IncidentCounts(tables(), str(output)), tmp_path / "in")
    stream.deliver(event_log=[alarm("2024-03-10 08:00")])
    with pytest.raises(AnalysisException, match="already exists"):
        stream.live.replay(str(tmp_path / "in"))


def test_ignores_stale_version_that_arrives_late(feeder):
    stream = feeder(HourlyUnits)
    stream.deliver(crib_transactions=[issue(1, "2024-03-10 08:30", quantity=2)])
    stream.deliver(crib_transactions=[issue(1, "2024-03-01 08:30")])
    assert stream.rows("hour_start", "open_issue_qty") == [(at("2024-03-10 08:00"), 2)]
    stream.deliver(crib_transactions=[issue(1, "2024-03-20 08:30", trans_ts=None)])
    assert stream.rows() == []


def test_alert_is_raised_at_deadline_and_retracted_by_late_cancellation(feeder):
    stream = feeder(UncancelledAlarms)
    just_before_deadline = at("2024-03-11 23:59:59.999999")
    deadline = at("2024-03-12")
    stream.deliver(
        event_log=[alarm("2024-03-10 08:00", received_ts=just_before_deadline)]
    )
    assert stream.rows() == []
    stream.deliver()
    stream.deliver(event_log=[log_row(deadline, "Heartbeat", received_ts=deadline)])
    assert stream.rows() == [(date(2024, 3, 10), "E1", "10-1", 1, deadline)]
    stream.deliver(
        crib_transactions=[
            cancellation(1, just_before_deadline, received_ts=at("2024-04-01"))
        ]
    )
    assert stream.rows() == []


def test_late_alarm_merges_multi_day_bursts(feeder):
    stream = feeder(JamBursts)
    timestamps = [
        at("2024-03-01 12:00") + timedelta(minutes=29 * step) for step in range(1001)
    ]
    stream.deliver(event_log=[alarm(ts) for ts in timestamps[:500] + timestamps[501:]])
    assert stream.rows("start_ts", "alarms") == [
        (timestamps[0], 500),
        (timestamps[501], 500),
    ]
    stream.deliver(event_log=[alarm(timestamps[500], "E2")])
    assert stream.rows() == [("10-1", timestamps[0], timestamps[-1], 1001, 2)]


def test_late_version_splits_validity_period_and_updates_next_version(spark, feeder):
    stream = feeder(TransactionHistory)
    early_ts, middle_ts, late_ts = (at(f"2024-03-{day} 09:00") for day in (10, 11, 12))
    first_version = issue(1, "2024-03-10 08:00", received_ts=early_ts)
    closed_version = first_version | {
        "status": "X",
        "quantity": 2,
        "received_ts": late_ts,
    }
    columns = ("version_seq", "valid_from", "valid_to", "changed_columns")
    stream.deliver(crib_transactions=[first_version, first_version, closed_version])
    assert stream.rows(*columns) == [
        (1, early_ts, late_ts, []),
        (2, late_ts, None, ["quantity", "status"]),
    ]

    stream.deliver(
        crib_transactions=[
            first_version | {"quantity": 2, "received_ts": middle_ts},
            closed_version,
        ]
    )
    assert stream.rows(*columns) == [
        (1, early_ts, middle_ts, []),
        (2, middle_ts, late_ts, ["quantity"]),
        (3, late_ts, None, ["status"]),
    ]
    as_of_times = (
        early_ts - timedelta(microseconds=1),
        early_ts,
        middle_ts,
        at("2030-01-01"),
    )
    snapshots = (
        transactions_as_of(spark, stream.live.output, ts) for ts in as_of_times
    )
    snapshot_rows = [
        to_sorted_rows(snapshot_df, "quantity", "status") for snapshot_df in snapshots
    ]
    assert snapshot_rows == [[], [(1, None)], [(2, None)], [(2, "X")]]
