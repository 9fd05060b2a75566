"""Reconcile vending dispensers' no-drop alarms with their transaction ledger."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dispense_recon.catalog import all_queries
from dispense_recon.days import Days
from dispense_recon.jobs.attachments import find_corrupt_attachments
from dispense_recon.jobs.catch_up import run_catch_up
from dispense_recon.jobs.crib_set import match_crib_set, run_crib_set_report
from dispense_recon.jobs.export import find_corrupt_exports, run_export
from dispense_recon.jobs.ledger import refresh_ledger, run_ledger
from dispense_recon.jobs.outbox import run_outbox
from dispense_recon.jobs.pending import run_pending
from dispense_recon.jobs.quarantine import (
    quarantine_alarms,
    quarantine_orphans,
    quarantine_tenants,
)
from dispense_recon.jobs.report import (
    run_report,
    run_report_from_ledger,
    run_report_in_stages,
)
from dispense_recon.jobs.run_tables import FINISHED_RUNS
from dispense_recon.jobs.scheduled import run_scheduled
from dispense_recon.jobs.snapshot import control_figures, take_snapshot
from dispense_recon.jobs.versions import load_versions, with_stored_versions
from dispense_recon.operators.notifications import DAILY_TEMPLATE
from dispense_recon.operators.schedule import create_runs
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.session import build_session
from dispense_recon.sources.database import Database
from dispense_recon.sources.roster_file import read_roster_file
from dispense_recon.sources.tables import SourceTables
from dispense_recon.sources.template_file import read_template_file
from dispense_recon.streaming.cells import Sharding
from dispense_recon.streaming.event_log_archive import LogArchive, with_archived_log
from dispense_recon.streaming.incremental_report_refresh import LiveReportTable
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

LIVE_TABLES = {
    table_cls.layout.name: table_cls
    for table_cls in (
        LiveReportTable,
        CurrentTransactions,
        TransactionHistory,
        LogArchive,
        IncidentCounts,
        HourlyUnits,
        AlarmIssuePairs,
        UncancelledAlarms,
        JamBursts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(args)


def _report(args: Namespace) -> None:
    """Write the labelled transactions for all active tenants."""
    _print_count(
        args.job(_load_source_tables(args), args.output, _days(args), _rules(args)),
        "report rows",
    )


def _versions(args: Namespace) -> None:
    """Load new transaction versions into the table bucketed by transaction number."""
    _print_count(
        load_versions(_load_source_tables(args), args.output, args.buckets), "versions"
    )


def _ledger(args: Namespace) -> None:
    """Write the current transactions, enriched with employee and station data."""
    _print_count(
        run_ledger(_load_source_tables(args), args.output, _days(args)), "ledger rows"
    )


def _refresh_ledger(args: Namespace) -> None:
    """Rebuild the ledger days affected by new transaction versions or master data changes."""
    date_ranges = refresh_ledger(_load_source_tables(args), args.output).spans
    print(
        "\n".join(f"rebuilt {first} to {last}" for first, last in date_ranges)
        or "nothing to rebuild"
    )


def _pending(args: Namespace) -> None:
    """Write the issue transactions that are pending cancellation."""
    pending_df = run_pending(
        _load_source_tables(args), args.output, _days(args), _rules(args)
    )
    _print_count(pending_df, "issues to cancel")


def _export(args: Namespace) -> None:
    """Write the report table and export one CSV file per tenant and day."""
    print(
        f"files in {run_export(_load_source_tables(args), args.output, _days(args), _rules(args))}"
    )


def _verify(args: Namespace) -> None:
    """Verify exported files, or the given runs' attachments, against their manifest."""
    if args.runs:
        corrupt_df = find_corrupt_attachments(
            _get_spark_session(args), args.output, args.runs
        )
    else:
        corrupt_df = find_corrupt_exports(
            _get_spark_session(args), args.output, _days(args)
        )
    if corrupt_rows := corrupt_df.orderBy("file_path").take(args.rows):
        raise SystemExit(
            "\n".join(f"{row.defect}: {row.file_path}" for row in corrupt_rows)
        )
    print("all files are intact")


def _as_of(args: Namespace) -> None:
    """Print or write the transactions as of a given timestamp."""
    transactions_df = transactions_as_of(
        _get_spark_session(args), args.history, args.at
    )
    if args.numbers:
        transactions_df = transactions_df.where(
            transactions_df["trans_number"].isin(args.numbers)
        )
    _show_or_store(transactions_df, args)


def _outbox(args: Namespace) -> None:
    """Write the summary email for each tenant and scheduled day to the outbox."""
    _print_count(
        run_outbox(_load_source_tables(args), args.output, _days(args), _rules(args)),
        "mails",
    )


def _scheduled(args: Namespace) -> None:
    """Execute the daily runs that have not finished yet."""
    tables = _load_source_tables(args)
    if args.at:
        runs_df = create_runs(tables.spark, args.at)
    else:
        runs_df = tables.checked("report_runs")["report_runs"]
    totals_df = run_scheduled(
        tables, args.output, runs_df, _rules(args), args.attachments
    )
    _print_count(totals_df, "tenant reports")


def _catch_up(args: Namespace) -> None:
    """Backfill the report for days that no run covered."""
    tables = _load_source_tables(args)
    if args.finished_runs:
        tables = tables.substituting(
            report_runs=FINISHED_RUNS.at(tables.spark, args.output).read()
        )
    _print_count(run_catch_up(tables, args.output, _rules(args)), "tenant reports")


def _crib_set(args: Namespace) -> None:
    """Build the report for the given cribs and day, and print the four outcome totals."""
    report = run_crib_set_report(
        _load_source_tables(args), args.output, args.cribs, args.day, _rules(args)
    )
    report.totals.show()


def _match(args: Namespace) -> None:
    """Match alarms for the given cribs and day, and print the issues to cancel and the counters."""
    result = match_crib_set(
        _load_source_tables(args), args.output, args.cribs, args.day, _rules(args)
    )
    result.no_drops.orderBy("trans_ts", "trans_number").show(args.rows, truncate=60)
    result.counters.show()


def _quarantine(args: Namespace) -> None:
    """Quarantine invalid roster rows, unparseable alarms and orphaned transactions."""
    tables = _load_source_tables(args).checked("tenants", "event_log")
    alarms_table = quarantine_alarms(
        tables["event_log"], args.output, rules=_rules(args)
    )
    _print_count(alarms_table.read(), "alarms")
    _print_count(
        quarantine_tenants(tables["tenants"], args.output).read(), "roster rows"
    )
    _print_count(quarantine_orphans(tables, args.output).read(), "transactions")


def _stream(args: Namespace) -> None:
    """Incrementally update a live table from files arriving in the inbox directory."""
    sharding = Sharding(args.pair_buckets, args.numbers_per_block)
    live_table = LIVE_TABLES[args.table](
        _load_source_tables(args), args.output, _rules(args), sharding
    )
    if args.rebuild and not isinstance(live_table, LiveReportTable):
        raise SystemExit("only the report can be rebuilt")
    if args.replay:
        live_table.replay(args.inbox, args.replay)
    if args.rebuild:
        live_table.rebuild(_days(args))
    elif isinstance(live_table, LiveReportTable):
        live_table.follow_masters()
    live_table.start(
        args.inbox, args.every, args.max_files_per_batch
    ).awaitTermination()
    _print_count(live_table.read(), f"rows in {live_table.table.path}")


def _snapshot(args: Namespace) -> None:
    """Snapshot the source database to a new directory and print control totals."""
    snapshot = take_snapshot(
        _get_spark_session(args), Database.from_file(args.settings), args.output
    )
    control_figures(snapshot).orderBy("table_name", "column_name").show(
        100, truncate=False
    )


def _query(args: Namespace) -> None:
    """Run a query and print its first rows or write the full result."""
    _show_or_store(
        all_queries()[args.name](_get_spark_session(args), args.source), args
    )


def _list_queries(args: Namespace) -> None:
    """List the available queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{_get_docstring_summary(query)}")


def _get_spark_session(args: Namespace) -> SparkSession:
    return build_session(args.master)


def _load_source_tables(args: Namespace) -> SourceTables:
    tables = SourceTables(_get_spark_session(args), args.source)
    if args.log_archive:
        tables = with_archived_log(tables, args.log_archive)
    if args.versions:
        tables = with_stored_versions(tables, args.versions)
    if args.roster:
        tables = tables.substituting(
            tenants=read_roster_file(tables.spark, args.roster)
        )
    if args.template:
        template_df = read_template_file(tables.spark, args.template, DAILY_TEMPLATE)
        tables = tables.substituting(mail_templates=template_df)
    return tables


def _days(args: Namespace) -> Days:
    return Days.between(args.first_day, args.last_day)


def _rules(args: Namespace) -> Rules:
    return Rules(**{field.name: getattr(args, field.name) for field in fields(Rules)})


def _show_or_store(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _print_count(df: DataFrame, label: str) -> None:
    print(f"{df.count()} {label}")


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def _parse_optional_hours(text: str) -> int | None:
    return None if text == "none" else int(text)


def _build_job_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("source", help="folder of the source tables")
    parser.add_argument("output", help="folder for the job's tables")
    parser.add_argument(
        "--roster", help="CSV file to read in place of the tenants table"
    )
    parser.add_argument(
        "--template", help="HTML file to read in place of the mail_templates table"
    )
    parser.add_argument(
        "--log-archive", metavar="OUTPUT", help="read the log from the archive there"
    )
    parser.add_argument(
        "--versions", metavar="OUTPUT", help="read the bucketed transactions there"
    )
    rules_group = parser.add_argument_group("rules")
    rules_group.add_argument("--program-name")
    rules_group.add_argument("--alarm-prefix")
    rules_group.add_argument("--employee-token", type=int)
    rules_group.add_argument("--lag-days", type=int)
    rules_group.add_argument("--lookback-hours", type=int)
    rules_group.add_argument(
        "--cancel-horizon-hours", type=_parse_optional_hours, help="a number, or 'none'"
    )
    rules_group.add_argument(
        "--legacy", action="store_true", help="produce the legacy layout"
    )
    parser.set_defaults(**vars(DEFAULT_RULES))
    return parser


def _build_period_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--first-day", type=date.fromisoformat, metavar="YYYY-MM-DD")
    parser.add_argument("--last-day", type=date.fromisoformat, metavar="YYYY-MM-DD")
    return parser


def _build_result_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--output", help="new folder to store the result in, as Parquet"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    return parser


def _build_parser() -> ArgumentParser:
    job_opts = _build_job_options()
    period_opts = _build_period_options()
    result_opts = _build_result_options()
    parser = ArgumentParser(prog="dispense-recon", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = _get_docstring_summary(handler)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        return subparser

    report = add_command("report", _report, job_opts, period_opts)
    mode_group = report.add_mutually_exclusive_group()
    for flag, job_func, help_text in (
        ("--in-stages", run_report_in_stages, "also store the versions and the ledger"),
        (
            "--from-ledger",
            run_report_from_ledger,
            "use the ledger that the output already holds",
        ),
    ):
        mode_group.add_argument(
            flag, dest="job", action="store_const", const=job_func, help=help_text
        )
    report.set_defaults(job=run_report)

    versions = add_command("versions", _versions, job_opts)
    versions.add_argument(
        "--buckets", type=int, help="how many; the first load fixes it"
    )

    add_command("ledger", _ledger, job_opts, period_opts)
    add_command("refresh-ledger", _refresh_ledger, job_opts)
    add_command("pending", _pending, job_opts, period_opts)
    add_command("export", _export, job_opts, period_opts)
    add_command("outbox", _outbox, job_opts, period_opts)
    add_command("quarantine", _quarantine, job_opts)

    scheduled = add_command("scheduled", _scheduled, job_opts)
    scheduled.add_argument(
        "--at",
        type=datetime.fromisoformat,
        nargs="+",
        help="run times in place of report_runs",
    )
    scheduled.add_argument(
        "--attachments", action="store_true", help="also write the CSV files"
    )

    catch_up = add_command("catch-up", _catch_up, job_opts)
    catch_up.add_argument(
        "--finished-runs",
        action="store_true",
        help="go by the output's runs, not by report_runs",
    )

    crib_opts = ArgumentParser(add_help=False)
    crib_opts.add_argument(
        "--cribs", required=True, help="N or LO-HI, or several with commas"
    )
    crib_opts.add_argument(
        "--day", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    add_command("crib-set", _crib_set, job_opts, crib_opts)
    match = add_command("match", _match, job_opts, crib_opts)
    match.add_argument("--rows", type=int, default=100, help="how many issues to print")

    stream = add_command("stream", _stream, job_opts, period_opts)
    stream.add_argument("--table", required=True, choices=LIVE_TABLES)
    stream.add_argument(
        "--inbox", required=True, help="folder with one subfolder per feed"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch every, say, '15 minutes'"
    )
    stream.add_argument("--max-files-per-batch", type=int)
    stream.add_argument(
        "--replay", type=int, metavar="LOADS", help="first replay the source"
    )
    stream.add_argument(
        "--rebuild", action="store_true", help="first derive the period again"
    )
    stream.add_argument("--pair-buckets", type=int, help="parts of a day of the report")
    stream.add_argument(
        "--numbers-per-block", type=int, help="transactions that lie together"
    )
    stream.set_defaults(**vars(Sharding()))

    as_of = add_command("as-of", _as_of, result_opts)
    as_of.add_argument(
        "history", help="output folder of the transaction_history stream"
    )
    as_of.add_argument("--at", required=True, type=datetime.fromisoformat)
    as_of.add_argument("--numbers", type=int, nargs="+", help="only these transactions")

    verify = add_command("verify", _verify, period_opts)
    verify.add_argument("output", help="folder that the files were exported into")
    verify.add_argument(
        "--runs", type=int, nargs="+", help="check these runs' attachments instead"
    )
    verify.add_argument(
        "--rows", type=int, default=100, help="how many damaged files to name"
    )

    snapshot = add_command("snapshot", _snapshot)
    snapshot.add_argument("settings", help="INI file with the database connection")
    snapshot.add_argument("output", help="folder for the five tables")

    query = add_command("query", _query, result_opts)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("source", help="folder of the source tables")

    add_command("queries", _list_queries)
    return parser
