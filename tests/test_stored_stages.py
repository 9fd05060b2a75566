"""Test that the materialized versions and ledger produce the same reports with fewer shuffles."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from dispense_recon import Days, Reconciliation, Rules, SourceTables
from dispense_recon.jobs.ledger import LedgerReconciliation, run_ledger
from dispense_recon.jobs.report import run_report_from_ledger, run_report_in_stages
from dispense_recon.jobs.versions import load_versions, with_stored_versions
from dispense_recon.sources.store import StoredTable
from tests.building import at, list_data_files, issue
from tests.comparing import assert_same_rows, to_sorted_rows, run_spec
from tests.worked_example import DAY

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_versions_are_loaded_once_despite_duplicates_late_data_and_retries(
    tables, output
):
    initial_rows = [issue(1, "2024-03-01 08:00")] * 2 + [issue(2, "2024-03-10 08:00")]
    load_versions(tables(crib_transactions=initial_rows), str(output), buckets=3)
    loaded_files = list_data_files(output / "versions" / "rows")

    # Transaction 3 arrives late: its timestamp precedes the first load's high-water mark.
    updated_source = tables(
        crib_transactions=[
            *initial_rows,
            issue(3, "2024-03-10 07:00"),
            issue(1, "2024-03-20"),
        ]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(StoredTable, "append", None)
        load_versions(updated_source, str(output))
    assert to_sorted_rows(
        load_versions(updated_source, str(output)), "trans_number", "trans_ts"
    ) == [
        (1, at("2024-03-01 08:00")),
        (1, at("2024-03-20")),
        (2, at("2024-03-10 08:00")),
        (3, at("2024-03-10 07:00")),
    ]
    assert loaded_files <= list_data_files(output)
    with pytest.raises(ValueError, match="lie in 3 buckets"):
        load_versions(updated_source, str(output), buckets=4)


@pytest.mark.parametrize(
    "days", [Days.between(), Days.of([date(2024, 3, 12)])], ids=["all", "one"]
)
def test_bucketed_versions_are_deduplicated_without_shuffle(
    spark, small_sample, output, final_plan, days
):
    source = SourceTables(spark, small_sample)
    load_versions(source, str(output))
    # Simulate a new Spark application, which has the files but no catalog entries.
    for table in spark.catalog.listTables(pattern="crib_versions_*"):
        spark.sql(f"DROP TABLE {table.name}")
    sources = source, with_stored_versions(source, str(output))
    unbucketed_df, bucketed_df = (
        Reconciliation(src, days=days).transactions for src in sources
    )
    shuffle_node = "Exchange hashpartitioning(trans_number"
    assert shuffle_node in final_plan(unbucketed_df) and shuffle_node not in final_plan(
        bucketed_df
    )
    has_timestamp = "trans_ts IS NOT NULL"
    assert_same_rows(
        bucketed_df.where(has_timestamp), unbucketed_df.where(has_timestamp)
    )


def test_with_stored_versions_raises_before_initial_load(tables, output):
    with pytest.raises(FileNotFoundError):
        with_stored_versions(tables(), str(output))


def test_staged_report_matches_sql_spec(spark, awkward, output):
    report_df = run_report_in_stages(SourceTables(spark, awkward), str(output))
    assert_same_rows(report_df, run_spec("flow_report", awkward))


def test_report_from_ledger_shuffles_transactions_once(
    spark, small_sample, output, spark_settings, final_plan
):
    source = SourceTables(spark, small_sample)
    rules = Rules(lookback_hours=6)
    run_ledger(source, str(output))
    ledger_recon = LedgerReconciliation(source, str(output), rules)
    direct_recon = Reconciliation(source, rules)
    with spark_settings(NO_BROADCAST_CONF):
        plan = final_plan(ledger_recon.report())
    assert not re.search(
        r"(crib_transactions|employees|inventory|stations)\.parquet", plan
    )
    assert len(re.findall("FileScan .*/ledger/", plan)) == 1
    # The other shuffles are for alarms, candidates that matched an incident, and their slice sizes.
    assert len(re.findall("- Exchange hashpartitioning", plan)) <= 6
    assert_same_rows(ledger_recon.totals(), direct_recon.totals())
    assert_same_rows(ledger_recon.balance(), direct_recon.balance())


def test_report_rejects_ledger_missing_adjacent_day(tables, output):
    day = Days.of([DAY])
    run_ledger(tables(), str(output), day.widened(1, 0))
    only_log_and_roster = tables(crib_transactions=[], employees=[])
    with pytest.raises(ValueError, match="lacks days"):
        run_report_from_ledger(only_log_and_roster, str(output), day)
    run_ledger(tables(), str(output), Days.of([date(2024, 3, 11)]))
    assert run_report_from_ledger(only_log_and_roster, str(output), day).count() == 13
    with pytest.raises(ValueError, match="legacy"):
        run_report_from_ledger(
            only_log_and_roster, str(output), day, Rules(legacy=True)
        )


def test_initial_load_shuffles_versions_once(tables, output, final_plan, monkeypatch):
    plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "insertInto",
        lambda writer, _: plans.append(final_plan(writer._df)),
    )
    load_versions(tables(), str(output), buckets=3)
    (plan,) = plans
    assert plan.count("Exchange hashpartitioning") == 1
