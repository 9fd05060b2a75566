"""Test the matching rules against hand-calculated results for a single day."""

from collections import defaultdict

import pytest

from dispense_recon import Days, Reconciliation, Rules
from dispense_recon.plans.incidents import reconciliation_stats
from dispense_recon.plans.steps.report import label_outcomes
from tests.comparing import to_sorted_rows
from tests.worked_example import DAY

EXPECTED_REPORT = {
    (1, "ENTREGUE"): [103],
    (1, "NAO QUEDA"): [101, 102, 302, 402],
    (1, "CANCELADO POR NAO QUEDA"): [202, 501],
    (2, "ENTREGUE"): [602, 603],
    (2, "CANCELADO"): [601],
    (5, "CANCELADO POR NAO QUEDA"): [501],
    (6, "CANCELADO POR NAO QUEDA"): [701, 702],
}
EXPECTED_LEGACY_REPORT = {
    **EXPECTED_REPORT,
    (1, "ENTREGUE"): [101, 102, 103, 402],
    (2, "ENTREGUE"): [602],
}


@pytest.fixture(scope="module")
def reports(spark, example):
    return {
        legacy: Reconciliation.read(
            spark, example, Rules(legacy=legacy), Days.of([DAY])
        )
        .report()
        .toArrow()
        for legacy in (False, True)
    }


@pytest.mark.parametrize(
    ("legacy", "expected"), [(False, EXPECTED_REPORT), (True, EXPECTED_LEGACY_REPORT)]
)
def test_outcomes(reports, legacy, expected):
    actual = defaultdict(list)
    for tenant_id, outcome, trans_number in to_sorted_rows(
        reports[legacy], "tenant_id", "outcome", "trans_number"
    ):
        actual[tenant_id, outcome].append(trans_number)
    assert actual == expected


def test_only_no_drops_have_two_labels_before_deduplication(spark, example):
    labels_df = label_outcomes(spark, example).where(f"report_date = '{DAY}'")
    expected = {**EXPECTED_REPORT, (1, "ENTREGUE"): [101, 102, 103, 402]}
    assert to_sorted_rows(labels_df, "tenant_id", "outcome", "trans_number") == sorted(
        (*key, trans_number)
        for key, trans_numbers in expected.items()
        for trans_number in trans_numbers
    )


def test_removes_spaces_from_codes_but_not_attributes(reports):
    rows = to_sorted_rows(
        reports[False], "trans_number", "item", "cost_center", "job_role"
    )
    assert (101, "GL01", "CC 10", "Line Lead") in rows
    assert (302, "MK02", "NA", "NA") in rows
    assert (402, "MK02", "NA", "Fitter") in rows


def test_legacy_layout_normalizes_attributes_by_outcome(reports):
    rows = to_sorted_rows(
        reports[True], "trans_number", "outcome", "cost_center", "job_role"
    )
    assert (101, "ENTREGUE", "CC 10", "Line Lead") in rows
    assert (101, "NAO QUEDA", "CC10", "LineLead") in rows


def test_totals_count_units_and_include_idle_tenants(spark, example):
    totals_df = Reconciliation.read(spark, example, days=Days.of([DAY])).totals()
    assert to_sorted_rows(totals_df) == [
        (1, DAY, 1, 8, 4, 0),
        (2, DAY, 12, 0, 0, 2),
        (4, DAY, 0, 0, 0, 0),
        (5, DAY, 0, 0, 3, 0),
        (6, DAY, 0, 0, 2, 0),
    ]


def test_reconciliation_stats(spark, example):
    stats_df = reconciliation_stats(spark, example).where(f"report_date = '{DAY}'")
    assert to_sorted_rows(
        stats_df, "tenant_id", "alarms", "cancels", "pending", "matched", "unmatched"
    ) == [
        (1, 9, 2, 7, 4, 3),
        (2, 0, 0, 0, 0, 0),
        (4, 0, 0, 0, 0, 0),
        (5, 1, 1, 0, 0, 0),
        (6, 1, 2, 0, 0, 0),
    ]
