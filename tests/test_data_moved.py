"""Tests that jobs minimize shuffles of full transaction rows without changing their results."""

import re

import pytest

from dispense_recon import Days, Reconciliation
from dispense_recon.analytics.audit.report_restatements import (
    report_restatements,
    select_restatable_versions,
)
from dispense_recon.operators import versions
from dispense_recon.operators.ordered import first_per_group
from dispense_recon.operators.versions import split_repeated
from dispense_recon.sources.store import StoredTable
from dispense_recon.streaming import journals
from dispense_recon.streaming.journals import Journal, VersionJournal
from dispense_recon.streaming.stream_hourly_units import HourlyUnits
from dispense_recon.streaming.transaction_history import TransactionHistory
from dispense_recon.streaming.transaction_upsert import CurrentTransactions
from tests.building import alarm, at, cancellation, issue
from tests.comparing import assert_same_rows, to_sorted_rows, run_spec
from tests.worked_example import DAY

# The first block has a transaction with three versions and a duplicate; the second has a single version.
VERSIONS = [
    *(issue(1, f"2024-03-{day}") for day in (10, 11, 11, 12)),
    issue(100_000, "2024-03-10"),
]


@pytest.fixture
def shuffles_of_writes(monkeypatch, capsys) -> list[list[str]]:
    """Record the first partitioning key of every shuffle in the plan of each stored table write."""
    shuffle_keys = []
    original_sorted = StoredTable._sorted

    def sorted_spy(table: StoredTable, df):
        df.explain()
        shuffle_keys.append(
            re.findall(r"Exchange \w+partitioning\((\w+)", capsys.readouterr().out)
        )
        return original_sorted(table, df)

    monkeypatch.setattr(StoredTable, "_sorted", sorted_spy)
    return shuffle_keys


def test_history_and_journal_each_shuffle_once(feeder, shuffles_of_writes):
    feeder(TransactionHistory).deliver(crib_transactions=VERSIONS)
    assert shuffles_of_writes == [["block"], ["block"]]


def test_history_is_complete_when_block_exceeds_task_row_limit(feeder, monkeypatch):
    monkeypatch.setattr(Journal, "task_rows", 2)
    stream = feeder(TransactionHistory)
    stream.deliver(crib_transactions=VERSIONS)
    assert stream.rows(
        "trans_number", "version_seq", "valid_to", "changed_columns"
    ) == [
        (1, 1, at("2024-03-11 00:01"), []),
        (1, 2, at("2024-03-12 00:01"), ["trans_ts"]),
        (1, 3, None, ["trans_ts"]),
        (100_000, 1, None, []),
    ]


def spy_on_ranked_trans_numbers(monkeypatch, module) -> set[int]:
    """Return a set that collects the transaction numbers in the module's later `first_per_group` calls."""
    trans_numbers = set()

    def first_per_group_spy(df, *args):
        trans_numbers.update(number for (number,) in to_sorted_rows(df, "trans_number"))
        return first_per_group(df, *args)

    monkeypatch.setattr(module, "first_per_group", first_per_group_spy)
    return trans_numbers


def test_journal_ranks_only_versions_with_duplicate_trans_numbers(tables, monkeypatch):
    entries_df = tables(crib_transactions=VERSIONS)["crib_transactions"].selectExpr(
        "*", "0 AS bucket"
    )
    ranked_numbers = spy_on_ranked_trans_numbers(monkeypatch, journals)
    current = to_sorted_rows(
        VersionJournal.current(entries_df), "trans_number", "trans_ts"
    )
    assert current == [(1, at("2024-03-12")), (100_000, at("2024-03-10"))]
    assert ranked_numbers == {1}


def test_restatements_prune_settled_transactions_without_losing_results(spark, tables):
    morning = at("2024-03-10 08:00")
    after_run = at("2024-03-13")
    settled = [
        issue(1, morning, "E2"),
        issue(2, morning, "E2"),
        issue(2, "2024-03-11", "E2"),
    ]
    restatable = [
        issue(3, morning, "E2", received_ts=after_run),
        *(issue(number, morning, "E2") for number in (4, 5, 6)),
        issue(4, "2024-03-20", "E2"),
        issue(5, "2024-01-01", "E2", received_ts=after_run),
        issue(6, after_run, "E2", trans_ts=None),
        issue(7, "2024-03-09 23:00"),
        cancellation(8, "2024-03-12 01:00"),
    ]
    source = tables(
        crib_transactions=settled + restatable,
        event_log=[alarm(morning)],
        report_runs=[{"run_id": 1, "run_ts": at("2024-03-12 06:30")}],
    )
    selected_df = select_restatable_versions(
        Reconciliation(source, days=Days.of([DAY]))
    )
    assert to_sorted_rows(selected_df, "trans_number") == sorted(
        (row["trans_number"],) for row in restatable
    )
    restated = report_restatements(spark, source.folder).toArrow()
    assert to_sorted_rows(restated, "trans_number") == list(zip(range(3, 9)))
    assert_same_rows(restated, run_spec("report_restatements", source.folder))


def test_current_transactions_and_journal_each_shuffle_once(feeder, shuffles_of_writes):
    feeder(CurrentTransactions).deliver(crib_transactions=VERSIONS)
    assert shuffles_of_writes == [["block"], ["block"]]


def test_oversized_block_is_repartitioned_by_trans_number(
    feeder, monkeypatch, shuffles_of_writes
):
    monkeypatch.setattr(Journal, "task_rows", 2)
    stream = feeder(CurrentTransactions)
    stream.deliver(crib_transactions=VERSIONS)
    assert shuffles_of_writes[-1] == ["block", "trans_number"]
    current = stream.rows("trans_number", "trans_ts")
    assert current == [(1, at("2024-03-12")), (100_000, at("2024-03-10"))]


def test_move_detection_checks_only_duplicate_trans_numbers_and_journals_shuffle_once(
    feeder, monkeypatch, shuffles_of_writes
):
    checked_numbers = []

    def split_repeated_spy(df):
        unique_df, duplicates_df = split_repeated(df)
        if "block" in df.columns:
            checked_numbers.append(set(to_sorted_rows(duplicates_df, "trans_number")))
        return unique_df, duplicates_df

    monkeypatch.setattr(journals, "split_repeated", split_repeated_spy)
    stream = feeder(HourlyUnits)
    stream.deliver(crib_transactions=[issue(1, "2024-03-10"), issue(2, "2024-03-10")])
    assert shuffles_of_writes[:2] == [["block"], ["day"]]
    stream.deliver(crib_transactions=[issue(1, "2024-03-20"), issue(3, "2024-03-20")])
    assert checked_numbers == [set(), {(1,)}]
    assert stream.rows("hour_start", "open_issues") == [
        (at("2024-03-10"), 1),
        (at("2024-03-20"), 2),
    ]


def test_get_versions_for_runs_ranks_only_duplicate_trans_numbers(tables, monkeypatch):
    source = tables(crib_transactions=VERSIONS)
    ranked_numbers = spy_on_ranked_trans_numbers(monkeypatch, versions)
    versions_df = versions.get_versions_for_runs(
        source["crib_transactions"], source["report_runs"]
    )
    assert to_sorted_rows(versions_df, "trans_number", "trans_ts", "superseded_ts") == [
        (1, at("2024-03-10"), at("2024-03-11 00:01")),
        (1, at("2024-03-11"), at("2024-03-12 00:01")),
        (1, at("2024-03-12"), None),
        (100_000, at("2024-03-10"), None),
    ]
    assert ranked_numbers == {1}
