"""Tests for batch job outputs and their behavior on reruns and restarts."""

import csv
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dispense_recon import Days, Reconciliation, SourceTables
from dispense_recon.analytics.consumption.monthly_statement import aggregate_by_month
from dispense_recon.analytics.reliability.retry_sessions import find_retry_sessions
from dispense_recon.jobs import scheduled
from dispense_recon.jobs.attachments import write_report_attachments
from dispense_recon.jobs.catch_up import run_catch_up
from dispense_recon.jobs.crib_set import match_crib_set, run_crib_set_report
from dispense_recon.jobs.export import run_export
from dispense_recon.jobs.ledger import run_ledger
from dispense_recon.jobs.outbox import run_outbox
from dispense_recon.jobs.quarantine import REJECTED_ALARMS, REJECTED_TENANTS
from dispense_recon.jobs.report import read_report, run_report
from dispense_recon.jobs.run_tables import RUN_ATTACHMENTS, RUN_COUNTERS
from dispense_recon.operators.notifications import compose_notifications
from dispense_recon.operators.schedule import create_runs
from dispense_recon.sources.report_files import read_report_files
from dispense_recon.sources.tables import SchemaError
from tests.building import (
    alarm,
    at,
    cancellation,
    list_data_files,
    issue,
    make_records,
    report_files,
    tenant,
)
from tests.comparing import assert_same_rows, to_sorted_rows, run_spec
from tests.worked_example import DAY, TABLES

DAY_BEFORE = date(2024, 3, 9)
DAY_AFTER = date(2024, 3, 11)


def test_rerun_overwrites_only_requested_days_including_empty_ones(
    spark, tables, output
):
    run_report(tables(), str(output))
    rejected = REJECTED_ALARMS.at(spark, str(output))
    assert to_sorted_rows(rejected.read(), "reason") == [("bad_crib",), ("too_short",)]
    assert to_sorted_rows(
        REJECTED_TENANTS.at(spark, str(output)).read(), "crib_spec"
    ) == [("12-10",)]
    assert to_sorted_rows(
        read_report(spark, str(output), Days.of([DAY]), 6), "trans_number"
    ) == [
        (701,),
        (702,),
    ]
    previous_day_files = list_data_files(
        output / "report" / f"report_date={DAY_BEFORE}"
    )

    corrected_source = tables(
        crib_transactions=[issue(1, "2024-03-10 08:00")], event_log=[]
    )
    run_report(corrected_source, str(output), Days.between(DAY, DAY_AFTER))
    assert to_sorted_rows(
        read_report(spark, str(output)), "report_date", "trans_number"
    ) == [
        (DAY_BEFORE, 301),
        (DAY_BEFORE, 302),
        (DAY_BEFORE, 401),
        (DAY, 1),
    ]
    assert previous_day_files and previous_day_files <= list_data_files(output)
    assert rejected.read().isEmpty()
    stored_df = read_report(spark, str(output))
    assert_same_rows(
        spark.read.parquet(str(output / "report")).select(stored_df.columns), stored_df
    )


def test_analytics_on_stored_tables_match_specs(spark, awkward, output):
    source = SourceTables(spark, awkward)
    ledger_df = run_ledger(source, str(output))
    assert_same_rows(
        ledger_df.drop("related_key", "trans_date"), run_spec("ledger_build", awkward)
    )
    retries_df = find_retry_sessions(ledger_df, Reconciliation(source).alarms)
    assert_same_rows(retries_df, run_spec("retry_sessions", awkward))
    monthly_df = aggregate_by_month(run_report(source, str(output)))
    assert_same_rows(monthly_df, run_spec("monthly_statement", awkward))


def test_schema_mismatch_fails_job_before_writing(tables, output):
    source = tables()
    pq.write_table(
        pa.table({"crib_bin": ["10-1"], "crib": ["ten"]}), source.path("stations")
    )
    with pytest.raises(
        SchemaError, match=r"stations.crib should be bigint.*bin .* is missing"
    ):
        run_report(source, str(output))
    assert not output.exists()


def test_export_writes_one_file_per_tenant_and_day_and_overwrites_on_rerun(
    spark, tables, output
):
    export_dir = run_export(tables(), str(output), Days.of([DAY]))
    files = report_files(output / "report_files")
    assert sorted(file.parent.name for file in files) == [
        f"tenant_id={n}" for n in (1, 2, 5, 6)
    ]
    with min(files).open(encoding="utf-8", newline="") as file:
        header, *lines = csv.reader(file)
    assert ",".join(header[1:]) == (
        "crib,bin,item,employee,Transdate,quantity,TypeDescription,"
        "Centro de Custo,Função,Binquantity,resultado"
    )
    assert [line[0] for line in lines] == [
        "103",
        "302",
        "101",
        "102",
        "402",
        "202",
        "501",
    ]

    run_export(tables(tenants=[tenant(2, "20")]), str(output), Days.of([DAY]))
    assert [file.parent.name for file in report_files(output / "report_files")] == [
        "tenant_id=2"
    ]
    lines = to_sorted_rows(
        read_report_files(spark, export_dir), "tenant_id", "line_number", "trans_number"
    )
    assert lines == [(2, 1, 602), (2, 2, 603), (2, 3, 601)]

    run_export(tables(), str(output), Days.of([DAY_BEFORE]))
    previous_day_files = report_files(
        output / "report_files" / f"report_date={DAY_BEFORE}"
    )
    run_export(tables(tenants=[]), str(output), Days.of([DAY]))
    assert (
        previous_day_files
        and report_files(output / "report_files") == previous_day_files
    )


def test_outbox_rerun_does_not_duplicate_emails(tables, output):
    run_outbox(tables(), str(output))
    emails = run_outbox(tables(), str(output)).toArrow()
    assert to_sorted_rows(emails, "tenant_id", "report_date") == [
        (n, DAY) for n in (1, 2, 4, 5, 6)
    ]
    assert to_sorted_rows(emails)[0][2:] == (
        ["a@example.com", "b@example.com"],
        "a@example.com,b@example.com",
        "RELATORIO ESPECIAL DE FLUXO - Alpha & Co - 2024-03-10",
        "<p style='width: 100%'>Alpha &amp; Co 2024-03-10/2024-03-10: 1, 8, 4, 0"
        " for $1 a <day>day</day></p>",
        "RelatorioEspFluxo2024-03-10",
    )


def test_notifications_accept_recipient_arrays_and_log_incomplete_template(
    spark, tables, caplog
):
    totals_df = spark.sql(
        f"SELECT 1L tenant_id, DATE'{DAY}' report_date, 0 delivered_qty, 0 no_drop_qty,"
        " 0 cancelled_no_drop_qty, 0 cancelled_other_qty"
    )
    tenants_df = tables()["tenants"].withColumn(
        "emails", F.lit(["a@example.com", "b,c@example.com"])
    )
    email = compose_notifications(totals_df, tenants_df, "<tenant></tenant>").first()
    assert email.recipients == ["a@example.com", "b,c@example.com"]
    assert email.html_body is None
    assert "day, day2, delivered" in caplog.text


def test_scheduled_runs_resume_after_failure_and_skip_finished_runs(
    spark, tables, output
):
    runs_df = create_runs(spark, [at("2024-03-11 06:30"), at("2024-03-12 06:30")])
    side_effects = iter([compose_notifications, None])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        # The second step fails after writing its detail rows.
        patch.setattr(
            scheduled, "compose_notifications", lambda *args: next(side_effects)(*args)
        )
        scheduled.run_scheduled(tables(), str(output), runs_df, runs_per_step=1)
    assert set(
        to_sorted_rows(scheduled.read_run_outbox(spark, str(output)), "report_date")
    ) == {(DAY_BEFORE,)}
    first_run_files = {
        file
        for file in list_data_files(output)
        if "run_id=20240311063000" in file.parts
    }

    totals_df = scheduled.run_scheduled(tables(), str(output), runs_df)
    assert len(first_run_files) == 4 and first_run_files <= list_data_files(output)
    assert to_sorted_rows(
        totals_df.where("tenant_id = 1"), "report_date", "report_rows"
    ) == [
        (DAY_BEFORE, 3),
        (DAY, 7),
    ]
    assert (
        scheduled.read_run_outbox(spark, str(output)).count() == totals_df.count() == 10
    )

    all_files = list_data_files(output)
    scheduled.run_scheduled(tables(), str(output), runs_df)
    assert list_data_files(output) == all_files


def test_run_includes_only_rows_received_at_or_before_run_time(tables, output):
    on_time = at("2024-03-12 06:30")
    too_late = at("2024-03-12 06:30:00.000001")
    source = tables(
        event_log=[
            alarm("2024-03-10 08:00"),
            alarm("2024-03-10 09:00", received_ts=too_late),
        ],
        crib_transactions=[
            issue(1, "2024-03-10 08:00"),
            issue(1, "2024-03-10 08:00", quantity=2, received_ts=on_time),
            issue(1, "2024-03-10 08:00", status="X", received_ts=too_late),
            cancellation(2, "2024-03-12 06:00", quantity=-5),
            cancellation(3, "2024-03-10 10:00", received_ts=too_late),
        ],
    )
    totals_df = scheduled.run_scheduled(source, str(output), source["report_runs"])
    assert to_sorted_rows(totals_df.where("tenant_id = 1")) == [
        (1, 1, DAY, 2, 2, 0, 5, 0)
    ]
    counters_df = scheduled.read_finished_runs(source.spark, str(output), RUN_COUNTERS)
    assert to_sorted_rows(counters_df)[:2] == [
        (1, 1, DAY, 1, 1, 1, 0, 0, 0),
        (1, 2, DAY, 0, 0, 0, 0, 0, 0),
    ]


def test_runs_for_same_day_write_separate_attachments(spark, tables, output):
    late_issue = issue(
        604, "2024-03-10 09:00", "E6", "20-1", received_ts=at("2024-03-12 12:00")
    )
    source = tables(crib_transactions=[*TABLES["crib_transactions"], late_issue])
    runs_df = create_runs(spark, [at("2024-03-12 06:30"), at("2024-03-12 16:00")])
    scheduled.run_scheduled(source, str(output), runs_df, attachments=True)

    def read_attachment_trans_numbers(run_id: int) -> list[int]:
        lines_df = read_report_files(spark, f"{output}/runs/files/run_id={run_id}")
        return [
            number
            for (number,) in to_sorted_rows(
                lines_df.where("tenant_id = 2"), "trans_number"
            )
        ]

    assert read_attachment_trans_numbers(20240312063000) == [601, 602, 603]
    assert read_attachment_trans_numbers(20240312160000) == [601, 602, 603, 604]


def test_each_email_has_one_named_attachment_even_if_empty_or_rerun(
    spark, tables, output
):
    source = tables()
    scheduled.run_scheduled(
        source, str(output), source["report_runs"], attachments=True
    )
    write_report_attachments(spark, str(output), [1])

    manifest = scheduled.read_finished_runs(
        spark, str(output), RUN_ATTACHMENTS
    ).toArrow()
    totals = to_sorted_rows(manifest, "tenant_id", "report_rows", "total_qty")
    assert totals == [(1, 7, 13), (2, 3, 14), (4, 0, 0), (5, 1, 3), (6, 2, 2)]
    row_counts = {
        output / path: count
        for path, count in to_sorted_rows(manifest, "file_path", "report_rows")
    }
    assert set(row_counts) == set((output / "runs" / "files").glob("*/*/*/[!.]*"))
    for file, count in row_counts.items():
        header, *lines = file.read_text("utf-8").splitlines()
        assert file.name == "RelatorioEspFluxo2024-03-10.csv"
        assert header.endswith("Função,Binquantity,resultado") and len(lines) == count


def test_catch_up_backfills_only_missed_days_and_is_idempotent(spark, tables, output):
    runs = make_records(
        "report_runs", (1, at("2024-03-11 06:30")), (2, at("2024-03-13 06:30"))
    )
    source = tables(report_runs=runs)
    run_report(source, str(output), Days.of([DAY_BEFORE]))
    existing_files = list_data_files(output / "report")

    totals = run_catch_up(source, str(output)).toArrow()
    stored_report = read_report(spark, str(output)).toArrow()
    assert set(to_sorted_rows(totals, "report_date", "resumed_ts")) == {
        (DAY, at("2024-03-13 06:30"))
    }
    assert set(to_sorted_rows(stored_report, "report_date")) == {(DAY_BEFORE,), (DAY,)}

    assert_same_rows(run_catch_up(source, str(output)), totals)
    assert_same_rows(read_report(spark, str(output)), stored_report)
    assert existing_files <= list_data_files(output)


def test_crib_set_report_returns_all_four_totals_even_without_activity(tables, output):
    source = tables(tenants=[])
    assert to_sorted_rows(run_crib_set_report(source, str(output), 20, DAY).totals) == [
        (12, 0, 0, 2)
    ]
    empty_report = run_crib_set_report(source, str(output), "60-999999999999", DAY)
    assert empty_report.detail.isEmpty()
    assert to_sorted_rows(empty_report.totals) == [(0, 0, 0, 0)]


def test_non_contiguous_crib_set_excludes_unlisted_cribs(tables, output):
    detail_df = run_crib_set_report(
        tables(tenants=[]), str(output), [50, 11, 50], DAY
    ).detail
    assert to_sorted_rows(detail_df, "trans_number") == [(501,), (701,), (702,)]


def test_match_crib_set_needs_no_tenants_and_returns_counters_even_without_alarms(
    tables, output
):
    other_crib_issue = issue(901, "2024-03-10 13:00", "E8", "10-1", crib=77)
    source = tables(
        tenants=[], crib_transactions=[*TABLES["crib_transactions"], other_crib_issue]
    )
    result = match_crib_set(source, str(output), [11, 10, 11], DAY)
    no_drops = to_sorted_rows(result.no_drops, "trans_number", "pending")
    assert no_drops == [(101, 2), (102, 2), (302, 1), (402, 3), (901, 1)]
    assert to_sorted_rows(result.counters) == [(9, 2, 7, 5, 2)]
    assert REJECTED_ALARMS.at(source.spark, str(output)).read().count() == 2
    assert to_sorted_rows(match_crib_set(source, str(output), 20, DAY).counters) == [
        (0, 0, 0, 0, 0)
    ]


@pytest.mark.parametrize("cribs", ["12-1", "1 to 3", "1,", -1, []])
def test_rejects_invalid_crib_set(tables, output, cribs):
    with pytest.raises(ValueError, match="LO-HI"):
        run_crib_set_report(tables(), str(output), cribs, DAY)
