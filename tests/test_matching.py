"""Test matching with custom rules and date filters against pure-Python reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta

import pytest

from dispense_recon import ALL_DAYS, Days, Reconciliation, Rules
from dispense_recon.analytics.rematching.one_to_one_settlement import (
    one_to_one_settlement,
)
from tests.building import alarm, at, cancellation, issue, write_source
from tests.comparing import to_sorted_rows, run_spec
from tests.worked_example import DAY, TABLES

SAMPLE_DAYS = Days.of([date(2024, 3, 1), date(2024, 3, 10), date(2024, 3, 12)])


def get_sorted_ledger(source_dir: str) -> list[dict]:
    rows = run_spec("dated_ledger", source_dir).to_pylist()
    return sorted(rows, key=lambda row: (row["trans_ts"], row["trans_number"]))


def reference_report_outcomes(
    ledger: list, alarms: list, cribs: range, day: date, rules: Rules
) -> dict[int, str]:
    midnight = datetime.combine(day, time())
    horizon_hours = rules.cancel_horizon_hours or math.inf

    def hours_since_midnight(row: dict) -> float:
        return (row["trans_ts"] - midnight) / timedelta(hours=1)

    outcomes = {
        row["trans_number"]: "ENTREGUE" if row["is_open_issue"] else "CANCELADO"
        for row in ledger
        if row["trans_date"] == day and row["crib"] is not None and row["crib"] in cribs
    }
    alarm_counts = Counter(
        (row["employee_id"], row["crib_bin"])
        for row in alarms
        if row["report_date"] == day and row["crib"] in cribs
    )
    for pair, count in alarm_counts.items():
        pair_rows = [
            row for row in ledger if (row["employee_id"], row["crib_bin"]) == pair
        ]
        cancellations = [
            row
            for row in pair_rows
            if row["is_cancellation"] and 0 <= hours_since_midnight(row) < horizon_hours
        ]
        issues = [row for row in pair_rows if row["is_open_issue"]]
        same_day_issues = [row for row in issues if row["trans_date"] == day]
        candidates = same_day_issues or [
            row
            for row in issues
            if -rules.lookback_hours <= hours_since_midnight(row) < 0
        ]
        no_drops = candidates[: max(count - len(cancellations), 0)]
        outcomes |= {
            row["trans_number"]: "CANCELADO POR NAO QUEDA" for row in cancellations
        }
        outcomes |= {row["trans_number"]: "NAO QUEDA" for row in no_drops}
    return outcomes


@pytest.mark.parametrize(
    ("rules", "days"),
    [
        (Rules(), ALL_DAYS),
        (Rules(), SAMPLE_DAYS),
        (Rules(lookback_hours=0, cancel_horizon_hours=24), SAMPLE_DAYS),
        (Rules(lookback_hours=24, cancel_horizon_hours=56), SAMPLE_DAYS),
        (Rules(cancel_horizon_hours=None), ALL_DAYS),
        (Rules(lookback_hours=6, cancel_horizon_hours=None), SAMPLE_DAYS),
    ],
)
def test_report_matches_reference_for_each_tenant_and_day(spark, awkward, rules, days):
    ledger = [
        r
        for r in get_sorted_ledger(awkward)
        if r["is_open_issue"] or r["is_cancellation"]
    ]
    alarms = run_spec("alarm_extract", awkward).to_pylist()
    dates = {row["trans_date"] for row in ledger} | {
        row["report_date"] for row in alarms
    }
    tenants = to_sorted_rows(
        run_spec("active_tenants", awkward), "tenant_id", "first_crib", "last_crib"
    )
    expected = [
        (tenant_id, day, *trans_outcome)
        for tenant_id, first_crib, last_crib in tenants
        for day in dates
        if day in days
        for trans_outcome in reference_report_outcomes(
            ledger, alarms, range(first_crib, last_crib + 1), day, rules
        ).items()
    ]
    report_df = Reconciliation.read(spark, awkward, rules, days).report("trans_number")
    assert to_sorted_rows(report_df) == sorted(expected)


def test_excludes_transaction_whose_latest_version_is_outside_requested_days(
    spark, tmp_path
):
    versions = [
        issue(1, "2024-03-10 08:00"),
        issue(1, "2024-02-01 08:00", received_ts=at("2024-04-01")),
        issue(2, "2024-03-10 08:00"),
        issue(2, "2024-04-01 08:00", trans_ts=None),
        issue(3, "2024-02-01 08:00"),
        issue(3, "2024-03-10 08:00"),
    ]
    source_dir = write_source(tmp_path, **{**TABLES, "crib_transactions": versions})
    report_df = Reconciliation.read(spark, source_dir, days=Days.of([DAY])).report(
        "trans_number"
    )
    assert to_sorted_rows(report_df, "trans_number") == [(3,)]


def test_alarm_format_and_program_name_are_configurable(spark, tmp_path):
    events = [
        alarm("2024-03-10 08:00"),
        {**alarm("2024-03-10 09:00"), "program_name": "kiosk"},
    ]
    events.append({**events[1], "message": "Stuck: E7 waits at 12-B"})
    rules = Rules(program_name="kiosk", alarm_prefix="Stuck:", employee_token=1)
    alarms_df = Reconciliation.read(
        spark, write_source(tmp_path, event_log=events), rules
    ).alarms
    assert to_sorted_rows(alarms_df, "employee_id", "crib_bin", "crib") == [
        ("E7", "12-B", 12)
    ]


@pytest.mark.parametrize(
    "settings", [{"lookback_hours": 25}, {"cancel_horizon_hours": 23}, {"lag_days": -1}]
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Rules(**settings)


def reference_settlement(source_dir: str) -> list[tuple]:
    unmatched_cancellations = [
        row for row in get_sorted_ledger(source_dir) if row["is_cancellation"]
    ]
    alarm_times_by_pair = defaultdict(list)
    alarms = run_spec("alarm_extract", source_dir)
    for employee, crib_bin, event_ts in to_sorted_rows(
        alarms, "employee_id", "crib_bin", "event_ts"
    ):
        alarm_times_by_pair[employee, crib_bin].append(event_ts)
    settlements = []
    for pair, alarm_times in alarm_times_by_pair.items():
        for alarm_seq, event_ts in enumerate(alarm_times, 1):
            matched_cancellation = (None, None)
            for row in unmatched_cancellations:
                in_window = 0 <= (row["trans_date"] - event_ts.date()).days <= 1
                if in_window and (row["employee_id"], row["crib_bin"]) == pair:
                    matched_cancellation = (row["trans_number"], row["trans_ts"])
                    unmatched_cancellations.remove(row)
                    break
            settlements.append((*pair, alarm_seq, event_ts, *matched_cancellation))
    return settlements


@pytest.mark.parametrize("source", ["awkward", "small_sample"])
def test_settlement_matches_greedy_reference(request, spark, source):
    source_dir = request.getfixturevalue(source)
    assert to_sorted_rows(
        one_to_one_settlement(spark, source_dir)
    ) == reference_settlement(source_dir)


def test_settlement_carries_shortfall_forward_across_days(spark, tmp_path):
    timestamps = [at("2024-03-01 12:00") + timedelta(days=day) for day in range(20)]
    tables = {
        "event_log": [alarm(ts) for ts in timestamps],
        "crib_transactions": [
            cancellation(day, timestamps[day]) for day in range(1, 20)
        ],
    }
    settlement_df = one_to_one_settlement(
        spark, write_source(tmp_path, **{**TABLES, **tables})
    )
    expected = [*((seq, seq) for seq in range(1, 20)), (20, None)]
    assert to_sorted_rows(settlement_df, "alarm_seq", "cancel_number") == expected


def test_selects_earliest_issues_across_burst_cuts(tables):
    # Transaction numbers decrease over time, and three issues share each timestamp.
    start = at("2024-03-10 08:00")
    issues = [
        issue(30_000 - n, start + timedelta(microseconds=n // 3)) for n in range(30_000)
    ]
    recon = Reconciliation(
        tables(event_log=[alarm(start)] * 10_000, crib_transactions=issues)
    )
    sorted_issues = sorted((row["trans_ts"], row["trans_number"]) for row in issues)
    assert len(recon.burst_cuts) > 10
    assert (
        to_sorted_rows(recon.no_drops(), "trans_ts", "trans_number")
        == sorted_issues[:10_000]
    )
