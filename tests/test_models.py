"""Test that the models beat simple baselines on held-out days and have no look-ahead leakage."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from dispense_recon.models.employee_usage_segments import employee_usage_segments
from dispense_recon.models.failure_wording_discovery import failure_wording_discovery
from dispense_recon.models.item_demand_forecast import item_demand_forecast
from dispense_recon.models.no_drop_risk_model import no_drop_risk_model
from dispense_recon.specs import load_spec_sql
from tests.awkward import generate_edge_case_tables
from tests.building import alarm, at, cancellation, issue, log_row, write_source
from tests.comparing import to_sorted_rows, run_spec, run_sql
from tests.worked_example import TABLES

CUTOFF = date(2024, 3, 25)
EDGE_CASE_CUTOFF = date(2024, 3, 12)


def load_labelled_issues(source: str) -> pd.DataFrame:
    query = f"""
        SELECT trans_number, crib_bin, trans_date, EXISTS (
            FROM ({load_spec_sql("alarm_extract")}) AS a
            WHERE a.employee_id = l.employee_id AND a.crib_bin = l.crib_bin
              AND a.event_ts BETWEEN l.trans_ts AND l.trans_ts + INTERVAL 60 SECOND
        ) AS alarmed
        FROM ({load_spec_sql("dated_ledger")}) AS l
        WHERE trans_type = 'ISSUE'
    """
    return run_sql(query, source).to_pandas().set_index("trans_number").sort_index()


def score_risks(spark, source: str, cutoff: date) -> pd.DataFrame:
    scored = no_drop_risk_model(spark, source, cutoff).toPandas()
    return scored.set_index("trans_number").sort_index()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_risk_model_beats_per_bin_and_constant_rate_baselines(spark, medium_sample):
    issues = load_labelled_issues(medium_sample)
    train = issues[issues.trans_date < CUTOFF]
    holdout = issues[issues.trans_date >= CUTOFF]
    scored = score_risks(spark, medium_sample, CUTOFF)
    assert scored.alarmed.equals(holdout.alarmed)

    per_bin = train.groupby("crib_bin").alarmed
    bin_rate = holdout.crib_bin.map((per_bin.sum() + 1) / (per_bin.size() + 20)).fillna(
        1 / 20
    )
    assert roc_auc(holdout.alarmed, scored.risk) > roc_auc(holdout.alarmed, bin_rate)
    constant_rate_mse = ((train.alarmed.mean() - holdout.alarmed) ** 2).mean()
    assert ((scored.risk - holdout.alarmed) ** 2).mean() < constant_rate_mse


def test_risk_model_ignores_status_related_key_and_same_day_alarms(
    spark, awkward, tmp_path
):
    issues = load_labelled_issues(awkward)
    scored = score_risks(spark, awkward, EDGE_CASE_CUTOFF)
    assert scored.alarmed.equals(issues.alarmed[issues.trans_date >= EDGE_CASE_CUTOFF])
    assert scored.risk.between(0, 1).all()

    tables = generate_edge_case_tables()
    masked_fields = {"status": "X", "related_key": None}
    tables["crib_transactions"] = [
        row | masked_fields for row in tables["crib_transactions"]
    ]
    tables["event_log"] = [
        row
        for row in tables["event_log"]
        if row["event_ts"] and row["event_ts"] < at("2024-03-12")
    ]
    masked_scores = score_risks(
        spark, write_source(tmp_path, **tables), EDGE_CASE_CUTOFF
    )
    first_day = issues.index[issues.trans_date == EDGE_CASE_CUTOFF]
    assert np.allclose(masked_scores.risk[first_day], scored.risk[first_day], atol=1e-6)


def test_risk_model_distinguishes_between_large_quantities(spark, tmp_path):
    times = [at("2024-03-20 08:00") + timedelta(hours=2 * step) for step in range(70)]
    issues = [
        issue(n, time, quantity=500 if n % 2 else 20) for n, time in enumerate(times)
    ]
    tables = {
        "crib_transactions": issues,
        "event_log": [alarm(time) for time in times[1::2]],
    }
    scored = score_risks(spark, write_source(tmp_path, **TABLES | tables), CUTOFF)
    assert len(scored) and ((scored.risk > 0.5) == scored.alarmed).all()


def test_risk_is_low_but_nonzero_without_alarm_history(spark, example):
    scored = score_risks(spark, example, date(2024, 3, 10))
    assert len(scored) and scored.risk.between(0.01, 0.1).all()


def test_forecast_beats_mean_baseline(spark, medium_sample):
    rows = item_demand_forecast(spark, medium_sample).toPandas()
    errors = (
        rows[["forecast_qty", "baseline_qty"]].sub(rows.actual_qty, axis=0).pow(2).sum()
    )
    assert errors.forecast_qty < errors.baseline_qty


def test_forecast_matches_constant_bulk_demand(spark, tmp_path):
    timestamps = [at("2024-02-26 12:00") + timedelta(days=day) for day in range(35)]
    issues = [issue(number, ts, quantity=100) for number, ts in enumerate(timestamps)]
    source = write_source(tmp_path, **TABLES | {"crib_transactions": issues})
    assert np.allclose(
        to_sorted_rows(item_demand_forecast(spark, source), "forecast_qty"), [[100]] * 7
    )


def test_forecast_covers_items_with_demand_and_ignores_future_data(
    spark, awkward, tmp_path
):
    demand, history = Counter(), Counter()
    for row in run_spec("booked_transactions", awkward).to_pylist():
        if row["is_open_issue"]:
            demand[row["tenant_id"], row["item"], row["report_date"]] += row["units"]
            if 1 <= (EDGE_CASE_CUTOFF - row["report_date"]).days <= 28:
                history[row["tenant_id"], row["item"]] += row["units"]
    forecast_days = [EDGE_CASE_CUTOFF + timedelta(days=offset) for offset in range(7)]
    expected = [
        (*key, day, demand[*key, day], total / 28)
        for key, total in (+history).items()
        for day in forecast_days
    ]
    forecast = to_sorted_rows(item_demand_forecast(spark, awkward, EDGE_CASE_CUTOFF))
    assert [row[:5] for row in forecast] == sorted(expected)
    assert all(0 <= row[5] < np.inf for row in forecast)

    tables = generate_edge_case_tables()
    tables["crib_transactions"] += [
        issue(5000 + number, "2024-03-12", "E1", "1-A", item="MK2")
        for number in range(50)
    ]
    with_spike = to_sorted_rows(
        item_demand_forecast(spark, write_source(tmp_path, **tables), EDGE_CASE_CUTOFF)
    )
    assert [row[5] for row in with_spike] == [row[5] for row in forecast]


@pytest.mark.parametrize("source", ["awkward", "small_sample", "medium_sample"])
def test_segments_are_compact_and_centroid_distances_are_exact(request, spark, source):
    source_dir = request.getfixturevalue(source)
    issues = run_spec("dated_ledger", source_dir).to_pandas().query("is_open_issue")
    counts = pd.crosstab(issues.employee_id, issues["item"].str[:2])
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = (
        employee_usage_segments(spark, source_dir)
        .toPandas()
        .set_index("employee_id")
        .sort_index()
    )
    assert result.issues.to_dict() == counts.sum(axis=1).to_dict()
    assert result.segment.between(0, 7).all()
    assigned_centroids = profiles.groupby(result.segment).transform("mean")
    assert np.allclose(
        result.distance, np.linalg.norm(profiles - assigned_centroids, axis=1)
    )
    assert (result.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 2
    centroids = assigned_centroids.drop_duplicates().to_numpy()
    min_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert np.isclose(result.distance, min_distances).mean() >= 0.9


@pytest.mark.parametrize("habits", [1, 2, 3])
def test_one_segment_per_profile_when_fewer_profiles_than_segments(
    spark, tmp_path, habits
):
    issues = [
        issue(
            badge * 10 + n,
            "2024-03-10",
            f"E{badge}",
            item="GL 01" if is_gloves else "MK02",
        )
        for badge in range(1, 7)
        for n, is_gloves in enumerate(i < badge % habits for i in range(10))
    ]
    source = write_source(tmp_path, **TABLES | {"crib_transactions": issues})
    result = employee_usage_segments(spark, source).toPandas()
    assert len(result) == 6 and result.segment.nunique() == habits
    assert np.allclose(result.distance, 0)


def test_flags_only_message_patterns_that_explain_cancellations(spark, tmp_path):
    # The log messages are synthetic.
    log, transactions = [], []
    for step in range(12):
        noon = at("2024-03-01 12:00") + timedelta(days=3 * step)
        cancel_ts = noon + timedelta(hours=1)
        transactions += [issue(step * 100 + n, noon, f"E{n}") for n in range(1, 9)]
        transactions += [
            cancellation(step * 100 + 10 + n, cancel_ts, f"E{n}") for n in (1, 2)
        ]
        log += [
            log_row(noon, "Spiral stuck\nbadge E1, slot (10-1)."),
            alarm(noon, "E2"),
            log_row(noon, "Flap opened by E2 at 10-1"),
            log_row(noon, "Flap opened by E3 at 10-1"),
            log_row(noon, "Badge E1 accepted"),
            log_row(noon, None),
        ]
    tables = TABLES | {"event_log": log, "crib_transactions": transactions}
    source = write_source(tmp_path, **tables)
    columns = (
        "message_pattern",
        "known_alarm",
        "cases",
        "cancelled_cases",
        "means_failure",
    )
    assert to_sorted_rows(failure_wording_discovery(spark, source), *columns) == [
        ("Flap opened by # at #", False, 12, 0, False),
        ("No Drop detected on issue attempt by employee # at #", True, 12, 12, True),
        ("Spiral stuck\nbadge #, slot (#).", False, 12, 12, True),
    ]


def test_message_patterns_use_all_lines_and_mask_badges_without_digits(spark, tmp_path):
    # The log messages are synthetic.
    badges = ["POOL", "GUEST", *(f"E{n}" for n in range(1, 9))]
    log, transactions = [], []
    for step in range(12):
        noon, failed_badge = (
            at("2024-03-01 12:00") + timedelta(days=3 * step),
            badges[step % 2],
        )
        transactions += [
            issue(step * 100 + n, noon, badge) for n, badge in enumerate(badges)
        ]
        transactions.append(
            cancellation(step * 100 + 50, noon + timedelta(hours=1), failed_badge)
        )
        log.append(log_row(noon, f"Motor report\nstuck for {failed_badge} at 10-1"))
        log.append(log_row(noon, "Motor report\nfine for E1 at 10-1"))
    employees = [{"employee_id": badge} for badge in badges]
    tables = TABLES | {
        "event_log": log,
        "crib_transactions": transactions,
        "employees": employees,
    }
    result = failure_wording_discovery(spark, write_source(tmp_path, **tables))
    assert to_sorted_rows(result, "message_pattern", "cases", "means_failure") == [
        ("Motor report\nfine for # at #", 12, False),
        ("Motor report\nstuck for # at #", 12, True),
    ]
