"""Test that executors write each tenant file atomically and once, with no per-file driver I/O."""

import hashlib
import os
import random
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from dispense_recon import Days
from dispense_recon.jobs.attachments import (
    write_report_attachments,
    find_corrupt_attachments,
)
from dispense_recon.jobs.export import (
    EXPORT_MANIFEST,
    find_corrupt_exports,
    read_export,
    run_export,
)
from dispense_recon.jobs.scheduled import run_scheduled
from dispense_recon.sources.named_files import STAGING_DIR, FileTree
from dispense_recon.sources.report_files import (
    FILE_KEY,
    read_report_files,
    replace_report_files,
    write_report_files,
)
from dispense_recon.sources.schemas import REPORT
from dispense_recon.sources.store import pad_to_schema
from dispense_recon.sources.workspace import Folder
from tests.building import issue, report_files, tenant
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.worked_example import DAY, TABLES


@pytest.fixture
def driver_calls(monkeypatch) -> Counter:
    """Count the library's driver-side file system calls by method name."""
    calls, original_init = Counter(), Folder.__init__

    class FileSystemSpy:
        def __init__(self, file_system) -> None:
            self._file_system = file_system

        def __getattr__(self, name: str):
            calls.update([name])
            return getattr(self._file_system, name)

    def patched_init(folder: Folder, *args) -> None:
        original_init(folder, *args)
        folder._file_system = FileSystemSpy(folder._file_system)

    monkeypatch.setattr(Folder, "__init__", patched_init)
    return calls


def make_report(df, *columns: str):
    return pad_to_schema(df.selectExpr(f"DATE'{DAY}' AS report_date", *columns), REPORT)


def test_publish_is_atomic_under_failed_and_concurrent_attempts(spark, tmp_path):
    tree = FileTree.at(spark, str(tmp_path))
    file = tmp_path / "a" / "report.csv"

    def failing_chunks():
        yield b"half of "
        raise OSError("stopped for the test")

    def chunks_with_concurrent_publish():
        yield b"new "
        tree.publish("a/report.csv", [b"new content"])
        yield b"content"

    tree.publish("a/report.csv", [b"old"])
    with pytest.raises(OSError, match="stopped for the test"):
        tree.publish("a/report.csv", failing_chunks())
    assert report_files(tmp_path) == {file} and file.read_bytes() == b"old"

    metadata = tree.publish("a/report.csv", chunks_with_concurrent_publish())
    assert report_files(tmp_path) == {file} and file.read_bytes() == b"new content"
    assert metadata == (11, hashlib.sha256(b"new content").hexdigest())


def test_task_retry_after_worker_crash_mid_write_publishes_one_file(spark, tmp_path):
    class CrashingFileTree(FileTree):
        def publish(self, path, chunks):
            def crashing_chunks():
                yield from chunks
                if path == "3.txt" and TaskContext.get().attemptNumber() == 0:
                    os._exit(1)

            return super().publish(path, crashing_chunks())

    lines_df = spark.range(200).selectExpr(
        "id % 20 AS file", "id", "string(id) AS line"
    )
    path_col = F.format_string("%d.txt", "file")
    manifest_df = CrashingFileTree.at(spark, str(tmp_path)).write(
        lines_df, ["file"], ["id"], path_col
    )
    assert to_sorted_rows(manifest_df, "file", "file_path") == [
        (n, f"{n}.txt") for n in range(20)
    ]
    (orphaned_file,) = report_files(tmp_path / STAGING_DIR)
    assert report_files(tmp_path) == {
        orphaned_file,
        *(tmp_path / f"{n}.txt" for n in range(20)),
    }
    assert (tmp_path / "3.txt").read_text().split() == [
        str(n) for n in range(3, 200, 20)
    ]


def test_arbitrary_text_round_trips_through_multi_batch_files(
    spark, spark_settings, tables, tmp_path
):
    # Random strings built from characters that have special meaning in CSV.
    rng = random.Random(4)
    characters = [*",\"'\\ \t\r\n#;aç", "\x00", "\ufeff", "\u2028", "\U0001f9e4"]
    texts = ["".join(rng.choices(characters, k=rng.randrange(5))) for _ in range(3000)]
    texts += [None, "null", "NA", "\\N", "x" * 2_000_000]
    tenants_df = tables(tenants=[tenant(n, text) for n, text in enumerate(texts)])[
        "tenants"
    ]
    text_exprs = (f"crib_spec AS {name}" for name in ("bin", "job_role"))
    report_df = make_report(
        tenants_df,
        "tenant_id AS trans_number",
        "tenant_id % 3 AS tenant_id",
        *text_exprs,
    )

    output_dir = str(tmp_path / "50% of [all] files")
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        manifest_df = write_report_files(
            report_df, report_df.select(*FILE_KEY).distinct(), output_dir
        )
    lines_df = read_report_files(spark, output_dir)
    assert_same_rows(lines_df.select(*REPORT), report_df)
    assert lines_df.where("line_number != trans_number DIV 3 + 1").isEmpty()
    assert to_sorted_rows(manifest_df, "report_rows") == [(1001,), (1002,), (1002,)]


def test_rerun_deletes_files_missing_from_manifest_but_keeps_other_days(
    spark, tmp_path
):
    report_df = make_report(spark.range(30), "id AS tenant_id", "id AS trans_number")
    previous_day_df = report_df.withColumn("report_date", F.lit(date(2024, 3, 9)))
    replace_report_files(
        report_df.union(previous_day_df), str(tmp_path), Days.between(last=DAY)
    )
    replace_report_files(
        report_df.where("tenant_id = 7"), str(tmp_path), Days.of([DAY])
    )
    file_counts = Counter(file.name for file in report_files(tmp_path))
    assert file_counts == {
        "RelatorioEspFluxo2024-03-09.csv": 30,
        "RelatorioEspFluxo2024-03-10.csv": 1,
    }


def test_manifest_describes_files_and_detects_corruption(spark, tables, output):
    export_dir = Path(run_export(tables(), str(output), Days.of([DAY])))
    manifest = EXPORT_MANIFEST.at(spark, str(output)).read().toArrow()
    control_totals = to_sorted_rows(manifest, "tenant_id", "report_rows", "total_qty")
    assert control_totals == [(1, 7, 13), (2, 3, 14), (5, 1, 3), (6, 2, 2)]
    contents = {
        str(file.relative_to(export_dir)): file.read_bytes()
        for file in report_files(export_dir)
    }
    metadata = [
        (path, len(data), hashlib.sha256(data).hexdigest())
        for path, data in contents.items()
    ]
    assert to_sorted_rows(manifest, "file_path", "file_bytes", "file_sha256") == sorted(
        metadata
    )

    first, second = (export_dir / path for path in sorted(contents)[:2])
    # Deliberately corrupt one file and delete another.
    first.write_bytes(first.read_bytes().replace(b"resultado", b"result"))
    second.unlink()
    defects = to_sorted_rows(
        find_corrupt_exports(spark, str(output)), "tenant_id", "defect"
    )
    assert defects == [(1, "changed"), (2, "missing")]
    assert to_sorted_rows(
        read_export(spark, str(output), tenant_id=6), "trans_number"
    ) == [(701,), (702,)]
    with pytest.raises(PythonException, match="has the header"):
        read_export(spark, str(output), tenant_id=1).collect()


def test_interrupted_extension_change_resumes_on_executors(
    spark, tmp_path, driver_calls
):
    initial_files = {f"{n}.txt": b"x" * n for n in range(30)} | {
        "done.bin": b"y",
        "other.csv": b"z",
    }
    for name, content in initial_files.items():
        (tmp_path / name).write_bytes(content)
    tree = FileTree.at(spark, str(tmp_path))
    driver_calls.clear()
    tree.change_extension(spark, ".txt", ".bin")
    unchanged = {
        name: initial_files[name] for name in ("0.txt", "done.bin", "other.csv")
    }
    expected = unchanged | {f"{n}.bin": b"x" * n for n in range(1, 30)}
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == expected
    assert not driver_calls


def test_rerun_driver_calls_do_not_grow_with_tenants_or_history(
    tables, tmp_path, driver_calls
):
    def count_rerun_calls(tenants: int, days: int) -> Counter:
        issues = [issue(day, f"2024-03-{10 + day} 08:00") for day in range(days)]
        roster = [tenant(n, "10") for n in range(tenants)]
        output = str(tmp_path / f"out-{days}")
        run_export(tables(tenants=roster, crib_transactions=issues), output)
        reduced_source = tables(tenants=roster[::2], crib_transactions=issues)
        driver_calls.clear()
        export_dir = Path(run_export(reduced_source, output, Days.of([DAY])))
        assert len(report_files(export_dir)) == tenants * days - tenants // 2
        return driver_calls.copy()

    assert count_rerun_calls(tenants=2, days=1) == count_rerun_calls(tenants=40, days=9)


def test_attachment_driver_calls_do_not_grow_with_tenants(
    spark, tables, tmp_path, driver_calls
):
    def count_attachment_calls(roster: list[dict]) -> Counter:
        source = tables(tenants=roster)
        output = tmp_path / f"out-{len(roster)}"
        run_scheduled(source, str(output), source["report_runs"])
        driver_calls.clear()
        write_report_attachments(spark, str(output), [1])
        calls = driver_calls.copy()
        assert len(report_files(output / "runs" / "files")) == len(roster)
        assert find_corrupt_attachments(spark, str(output), [1]).isEmpty()
        return calls

    baseline_calls = count_attachment_calls(TABLES["tenants"][:2])
    assert baseline_calls and baseline_calls == count_attachment_calls(
        [tenant(n, f"{n}-50") for n in range(1, 51)]
    )


def test_small_files_are_batched_and_irregular_files_are_parsed_separately(tmp_path):
    # Synthetic data: the last four files use formats that the writer never produces.
    regular = [b"1,a\n2,b\n", b"", b'3,"c\n""d"""\n4,""\n']
    irregular = [b"5,e", b"6,f\n\n7,g\n", b"8,h\r9,i\r\n", b'10,j"\n11,k"\n']
    paths = [f"{i}.csv" for i in range(7)]
    contents = [b"number,text\n" + body for body in regular + irregular]
    tree = FileTree(f"file:{tmp_path}")
    files = pa.record_batch({"file_path": paths})
    (manifest,) = tree._write_files([files.append_column("line", pa.array(contents))])
    assert list(manifest["file_bytes"]) == list(map(len, contents))

    schema = pa.schema({"number": pa.int64(), "text": pa.string()})
    batches = [pa.table(batch) for batch in tree._read_records([files], schema)]
    assert len(batches) == 1 + len(irregular)
    assert to_sorted_rows(
        pa.concat_tables(batches), "number", "text", "file_path", "line_number"
    ) == [
        (1, "a", "0.csv", 1),
        (2, "b", "0.csv", 2),
        (3, 'c\n"d"', "2.csv", 1),
        (4, "", "2.csv", 2),
        (5, "e", "3.csv", 1),
        (6, "f", "4.csv", 1),
        (7, "g", "4.csv", 2),
        (8, "h", "5.csv", 1),
        (9, "i", "5.csv", 2),
        (10, 'j"', "6.csv", 1),
        (11, 'k"', "6.csv", 2),
    ]
