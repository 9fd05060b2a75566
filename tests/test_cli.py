"""Tests for the CLI, run in-process with the shared test Spark session."""

from pathlib import Path

import pytest

from dispense_recon.catalog import all_queries
from dispense_recon.cli import main
from dispense_recon.jobs.scheduled import read_run_outbox
from dispense_recon.sources.schemas import DATABASE_TABLES
from tests.building import write_table
from tests.worked_example import TABLES

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        (
            "report --first-day 2024-03-10 --last-day 2024-03-10 --legacy",
            "15 report rows",
        ),
        (
            "report --first-day 2024-03-10 --last-day 2024-03-10 --in-stages",
            "13 report rows",
        ),
        ("versions --buckets 2", "20 versions"),
        ("ledger --last-day 2024-03-09", "3 ledger rows"),
        ("refresh-ledger", "nothing to rebuild"),
        (
            "pending --lookback-hours 0 --cancel-horizon-hours none",
            "3 issues to cancel",
        ),
        ("scheduled --at 2024-03-10T02:30", "5 tenant reports"),
        ("catch-up", "0 tenant reports"),
        ("crib-set --cribs 10-11 --day 2024-03-10", "|1|8|4|0|"),
        ("match --cribs 10,50 --day 2024-03-10", "|9|3|7|4|3|"),
        ("quarantine", "2 alarms 1 roster rows 3 transactions"),
    ],
)
def test_job_prints_expected_output(run, example, tmp_path, command, printed):
    name, *options = command.split()
    assert printed.replace(" ", "") in "".join(
        run(name, example, tmp_path, *options).split()
    )


def test_daily_runs_require_only_database_tables_roster_and_template(
    run, spark, tmp_path
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    for table in DATABASE_TABLES:
        write_table(source / f"{table}.parquet", table, TABLES[table])
    file_options = [
        "--roster",
        EXAMPLES_DIR / "roster.csv",
        "--template",
        EXAMPLES_DIR / "daily.html",
    ]

    run(
        "scheduled",
        source,
        output,
        *file_options,
        "--at",
        "2024-03-11T06:30",
        "2024-03-13T06:30",
    )
    outbox_df = read_run_outbox(spark, str(output))
    email = outbox_df.where("tenant_id = 2 AND report_date = '2024-03-09'").first()
    assert "<h1>Example Shipyard, 2024-03-09</h1>" in email.html_body
    assert "<td>Delivered</td><td>6</td>" in email.html_body
    assert (
        run("catch-up", source, output, *file_options, "--finished-runs")
        == "2 tenant reports\n"
    )


def test_stream_replays_source_with_roster_file(run, example, tmp_path):
    roster = tmp_path / "roster.csv"
    roster.write_text("tenant_id,tenant_name,crib_spec,emails,inactive\n9,Only,50,,0\n")
    options = [
        "--table",
        "incident_counts",
        "--inbox",
        tmp_path / "inbox",
        "--roster",
        roster,
    ]
    assert run("stream", example, tmp_path, *options, "--replay", 2).startswith(
        "1 rows"
    )


def test_job_reads_archived_log_and_stored_versions(run, tables, example, output):
    replay_options = ["--inbox", output / "in", "--replay", 1]
    run("stream", example, output, "--table", "log_archive", *replay_options)
    run("versions", example, output)
    empty_feeds_dir = tables(event_log=[], crib_transactions=[]).folder
    options = ["--log-archive", output, "--versions", output, "--day", "2024-03-10"]
    stdout = run("crib-set", empty_feeds_dir, output, "--cribs", "10-11", *options)
    assert "|1|8|4|0|" in stdout.replace(" ", "")


def test_as_of_queries_history_at_point_in_time(run, example, output):
    options = ["--inbox", output / "in", "--replay", 1, "--numbers-per-block", 500]
    run("stream", example, output, "--table", "transaction_history", *options)
    assert len(list(output.glob("transaction_history/block=*"))) == 2
    stdout = run("as-of", output, "--at", "2024-03-10T08:02", "--numbers", 101, 102)
    assert "101|" in stdout and "102|" not in stdout


def test_verify_fails_when_exported_file_is_modified(run, example, output):
    run("export", example, output, "--last-day", "2024-03-09")
    assert run("verify", output) == "all files are intact\n"
    next(output.rglob("*.csv")).write_text("")
    with pytest.raises(
        SystemExit, match="changed: report_date=2024-03-09/tenant_id=1/"
    ):
        run("verify", output)


def test_query_prints_result_or_writes_parquet(run, spark, example, tmp_path):
    assert "10-2" in run("query", "alarm_extract", example)
    run("query", "alarm_extract", example, "--output", tmp_path / "alarms")
    assert spark.read.parquet(str(tmp_path / "alarms")).count() == 12


def test_queries_lists_every_query_with_description(run):
    lines = run("queries").splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)
