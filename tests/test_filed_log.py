"""Tests that a date-partitioned log matches an unpartitioned one and that daily runs prune partitions."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dispense_recon import Days, Reconciliation, SourceTables
from dispense_recon.jobs.quarantine import REJECTED_ALARMS
from dispense_recon.jobs.report import run_report
from dispense_recon.jobs.scheduled import run_scheduled
from dispense_recon.plans.steps.log import filter_report_day, scan_event_log
from dispense_recon.sources.schemas import EVENT_LOG
from dispense_recon.sources.tables import SchemaError
from dispense_recon.streaming.event_log_archive import LogArchive, with_archived_log
from tests.building import alarm, list_data_files, log_row, write_table
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.worked_example import DAY, TABLES

NULL_TS_ALARM = alarm("2024-03-10 08:00", event_ts=None)
LOG = [
    *TABLES["event_log"],
    NULL_TS_ALARM,
    alarm("2024-03-09 23:00"),
    alarm("2000-01-01"),
]
NULL_DATE_PARTITION = "log_date=__HIVE_DEFAULT_PARTITION__"


def partitioned(
    unpartitioned: SourceTables, output_dir: Path, without: str = ""
) -> SourceTables:
    for name in TABLES.keys() - {"event_log"}:
        write_table(output_dir / f"{name}.parquet", name, TABLES[name])
    log_df = (
        unpartitioned["event_log"]
        .withColumn("log_date", F.to_date("event_ts"))
        .drop(without)
    )
    log_df.write.partitionBy("log_date").parquet(str(output_dir / "event_log.parquet"))
    return SourceTables(unpartitioned.spark, str(output_dir))


def corrupt_other_partitions(table_dir: Path) -> None:
    """Corrupt all partitions except `DAY` and the null date, so that reading one fails the test."""
    required_partitions = {f"log_date={DAY}", NULL_DATE_PARTITION}
    other_files = [
        file
        for file in list_data_files(table_dir)
        if required_partitions.isdisjoint(file.parts)
    ]
    assert len(other_files) >= 3
    for file in other_files:
        file.write_bytes(b"not Parquet")


def test_partitioned_log_matches_unpartitioned_and_runs_prune_partitions(
    spark, tables, tmp_path, output
):
    unpartitioned = tables(event_log=LOG)
    source = partitioned(unpartitioned, tmp_path / "partitioned")
    assert_same_rows(
        scan_event_log(spark, source.folder),
        scan_event_log(spark, unpartitioned.folder),
    )

    corrupt_other_partitions(Path(source.path("event_log")))
    assert_same_rows(
        filter_report_day(spark, source.folder),
        filter_report_day(spark, unpartitioned.folder),
    )
    input_files = Reconciliation(source, days=Days.of([DAY])).report().inputFiles()
    assert {Path(file).parent.name for file in input_files if "event_log" in file} == {
        f"log_date={DAY}"
    }
    totals_df = run_scheduled(source, str(output), source["report_runs"])
    assert to_sorted_rows(totals_df.where("tenant_id = 1")) == [
        (1, 1, DAY, 7, 1, 8, 4, 0)
    ]
    rejected = to_sorted_rows(REJECTED_ALARMS.at(spark, str(output)).read(), "reason")
    assert rejected == [("bad_crib",), ("no_time",), ("too_short",)]


def test_partitioned_log_with_missing_column_raises_schema_error(
    tables, tmp_path, output
):
    source = partitioned(tables(), tmp_path / "partitioned", without="program_name")
    with pytest.raises(SchemaError, match="event_log.program_name"):
        run_report(source, str(output), Days.of([DAY]))
    assert not output.exists()


def test_report_reads_archive_partition_including_late_arriving_rows(
    feeder, tables, output
):
    stream = feeder(LogArchive)
    stream.deliver(event_log=LOG[2:])
    files_before = list_data_files(output / "log_archive")
    stream.deliver(event_log=LOG[:2])
    changed_files = files_before ^ list_data_files(output / "log_archive")
    assert {file.parts[-3:-1] for file in changed_files} == {
        (f"log_date={DAY}", "batches=1-1")
    }

    unpartitioned = tables(event_log=LOG)
    assert_same_rows(
        with_archived_log(unpartitioned, str(output))["event_log"],
        unpartitioned["event_log"],
    )
    corrupt_other_partitions(output / "log_archive")
    archived = with_archived_log(tables(event_log=[]), str(output))
    days = Days.of([DAY])
    report_df = run_report(archived, str(output), days)
    assert_same_rows(report_df, Reconciliation(unpartitioned, days=days).report())


def test_redelivered_batch_is_skipped_but_duplicate_rows_are_kept(feeder):
    stream = feeder(LogArchive)
    duplicates = [log_row("2024-03-10 08:00", "Door opened")] * 2
    stream.deliver(event_log=[*duplicates, NULL_TS_ALARM])
    stream.deliver(event_log=[NULL_TS_ALARM, *duplicates])
    stream.deliver(event_log=duplicates[:1])
    assert stream.rows("log_date") == [(None,), (DAY,), (DAY,), (DAY,)]


def test_archives_years_outside_python_date_range(spark, feeder, tables):
    archive = feeder(LogArchive).live
    years_expr = "explode(array(-5, 1, 12345)) AS year"
    years_df = tables(event_log=[alarm("2024-03-10")])["event_log"].selectExpr(
        "*", years_expr
    )
    log_df = years_df.withColumn(
        "event_ts", F.expr("make_timestamp_ntz(year, 1, 1, 0, 0, 0)")
    )
    archive.apply({"event_log": log_df.select(*EVENT_LOG)}, 0)
    assert to_sorted_rows(archive.read().select(F.year("log_date"))) == [
        (-5,),
        (1,),
        (12345,),
    ]

    source = with_archived_log(archive.tables, archive.output)
    assert source.log(Days.between()).count() == 3
    assert source.log(Days.between(date(2024, 1, 1), date(2024, 12, 31))).isEmpty()
