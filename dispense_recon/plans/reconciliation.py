"""Build the reconciliation plan for one source, stage by stage."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispense_recon.days import ALL_DAYS, Days
from dispense_recon.functions.outcomes import NO_DROP, units
from dispense_recon.functions.times import is_after_last_full_second
from dispense_recon.operators.alarms import (
    INCIDENT,
    EMPLOYEE_BIN_KEY,
    accepted_alarms,
    count_incidents,
)
from dispense_recon.operators.joins import lookup_join, cross_join_calendar
from dispense_recon.operators.labelling import (
    booked_crib,
    label_candidates,
    format_report_details,
)
from dispense_recon.operators.ledger import MasterTables
from dispense_recon.operators.matching import (
    compute_incident_balances,
    generate_match_candidates,
    rank_candidates,
)
from dispense_recon.operators.nearest import find_latest_issue_before
from dispense_recon.operators.ordered import (
    SplitPoint,
    AggregateSpec,
    TransactionStats,
    collect_transaction_stats,
)
from dispense_recon.operators.ranges import CribRangeIndex, expand_ranges
from dispense_recon.operators.roster import validate_roster, filter_by_state
from dispense_recon.operators.schedule import with_report_date
from dispense_recon.operators.totals import aggregate_outcomes
from dispense_recon.operators.versions import (
    EXTENT_AGGREGATES,
    current_versions,
    filter_versions,
)
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.sources.schemas import MASTER_TABLES, TRANSACTION_DETAIL
from dispense_recon.sources.tables import SourceTables

# The transaction columns required for matching.
_MATCHING_COLUMNS = (
    "trans_number",
    *EMPLOYEE_BIN_KEY,
    "item",
    "trans_ts",
    "trans_type",
    "status",
)
# The employee/bin key, using the column names of the source transactions table.
LEDGER_EMPLOYEE_BIN_KEY = ("issued_to", "crib_bin")


class Reconciliation:
    """Lazy DataFrames for every stage from the source tables to the report.

    Tenants and dates are columns, so one plan covers all tenants and any set of days. Restricting
    `days` prunes the input and returns exactly those days' rows of the unrestricted result.
    Building a plan triggers up to two small jobs: one sizes the roster, and the other both bounds
    the search for later versions and detects skewed keys.

    Example:
        >>> recon = Reconciliation.read(spark, "s3a://fleet/tables", days=Days.of([yesterday]))
        >>> recon.report().where("tenant_id = 7").show()
    """

    incident_key: tuple[str, ...] = INCIDENT
    # Extra aggregates to compute over the relevant versions during the skew detection scan.
    more_figures: tuple[AggregateSpec, ...] = ()

    def __init__(
        self, tables: SourceTables, rules: Rules = DEFAULT_RULES, days: Days = ALL_DAYS
    ) -> None:
        self.tables = tables
        self.rules = rules
        self.days = days
        self.transaction_days = days.widened(rules.days_before, rules.days_after)

    @staticmethod
    def read(
        spark: SparkSession,
        source: str,
        rules: Rules = DEFAULT_RULES,
        days: Days = ALL_DAYS,
    ) -> Reconciliation:
        """Create a reconciliation over the tables in the `source` directory."""
        return Reconciliation(SourceTables(spark, source), rules, days)

    @cached_property
    def roster(self) -> DataFrame:
        """All tenants, with their crib bounds and roster state."""
        return validate_roster(self.tables["tenants"])

    @cached_property
    def tenants(self) -> DataFrame:
        """The active tenants, which receive reports."""
        return filter_by_state(self.roster, "active")

    @cached_property
    def crib_bounds(self) -> DataFrame:
        """Each active `tenant_id` with its `first_crib` and `last_crib`."""
        return self.tenants.selectExpr("tenant_id", "first_crib", "last_crib")

    @cached_property
    def scope(self) -> CribRangeIndex:
        """Range index for looking up the active tenants that cover a crib."""
        return CribRangeIndex(self.crib_bounds)

    def tenant_cribs(self) -> DataFrame:
        """Return one row per active `tenant_id` and `crib` in its range, including unused cribs."""
        cribs = expand_ranges(self.crib_bounds, "first_crib", "last_crib", "crib")
        return cribs.select("tenant_id", "crib")

    @cached_property
    def runs(self) -> DataFrame:
        """The scheduled runs, each with its report date."""
        runs = with_report_date(self.tables["report_runs"], self.rules)
        return runs.where(self.days.has_date("report_date"))

    @cached_property
    def scheduled_days(self) -> Days:
        """The subset of `days` reported by a scheduled run."""
        return Days.found_in(self.runs, "report_date")

    def accepted_alarms(self) -> DataFrame:
        """Return the parseable alarms logged on the selected days."""
        return accepted_alarms(self.tables.log(self.days), self.rules)

    @cached_property
    def alarms(self) -> DataFrame:
        """The alarms included in the reconciliation, regardless of tenant."""
        alarms = self.accepted_alarms()
        return (
            alarms.where(~is_after_last_full_second("event_ts"))
            if self.rules.legacy
            else alarms
        )

    @cached_property
    def incidents(self) -> DataFrame:
        """The incidents with their alarm counts, regardless of tenant."""
        return count_incidents(self.alarms, self.incident_key)

    def relevant_versions(self) -> Column | None:
        """Return a predicate for the versions that can affect the result, or `None` if all can."""
        return (
            None
            if self.days == ALL_DAYS
            else self.transaction_days.has_time("trans_ts")
        )

    @cached_property
    def versions(self) -> DataFrame:
        """The relevant transaction versions, plus the rows needed to detect superseded ones."""
        versions = self.tables["crib_transactions"]
        predicate = self.relevant_versions()
        if predicate is None:
            return versions
        return filter_versions(
            versions, predicate, extent=self._overview.figures[: len(EXTENT_AGGREGATES)]
        )

    @cached_property
    def transactions(self) -> DataFrame:
        """The current version of each transaction."""
        return current_versions(self.versions)

    @cached_property
    def masters(self) -> MasterTables:
        """The employee, item and station tables a transaction must match to enter the ledger."""
        return MasterTables(*(self.tables[name] for name in MASTER_TABLES))

    @cached_property
    def ledger(self) -> DataFrame:
        """The transactions with a timestamp and a known employee, item and bin."""
        return self.masters.admit(self.transactions).withColumn("units", units())

    @cached_property
    def burst_cuts(self) -> list[SplitPoint]:
        """Split points for skewed employee/bin keys whose transactions must be sorted in chunks."""
        return self._find_cuts()

    def offers(self, *columns: str) -> DataFrame:
        """Return match candidates: open issues and cancellations, once per eligible report date.

        Candidates are not yet checked against the master tables. Here and in the methods below,
        `columns` are the ledger columns to include in addition to those required for matching.
        """
        candidates = generate_match_candidates(
            self._transactions_with(*columns), self.incidents, self.rules
        )
        return candidates.where(self.days.has_date("report_date"))

    def met_offers(self, *columns: str) -> DataFrame:
        """Return the ledger candidates that match an incident, with that incident's columns.

        Incidents are joined first, which leaves far fewer rows to check against the master tables.
        """
        matched = lookup_join(self.offers(*columns), self.incidents, self.incident_key)
        return self._admit(matched, columns)

    def marked_offers(self, *columns: str) -> DataFrame:
        """Return the ledger candidates with the cribs that assign them to tenant reports.

        `alarm_crib` is set if the candidate is allocated to an incident, and `booked_crib` is set
        on the transaction's own date. Matched candidates are ranked; unmatched ones are kept only
        if they have a `booked_crib`. Each row is joined to the master tables once, in one of the
        two branches.
        """
        not_null_condition = " AND ".join(
            f"{name} IS NOT NULL" for name in (*self.incident_key, "trans_ts")
        )
        candidates = self.offers("crib", *columns).where(not_null_condition)
        with_booked_crib = candidates.withColumn(
            "booked_crib", booked_crib(self.rules)
        ).drop("crib")
        joined = lookup_join(
            with_booked_crib,
            self.incidents.drop("first_alarm_ts"),
            self.incident_key,
            "left",
        )
        ranked = self._weigh(
            self._admit(joined.where("alarms IS NOT NULL"), columns)
        ).withColumn(
            "alarm_crib",
            F.expr("IF(verdict IN ('chosen', 'cancellation'), alarm_crib, NULL)"),
        )
        # A single predicate is not pushed below the join, so both branches can reuse its shuffle.
        unmatched = joined.where("IF(alarms IS NULL, booked_crib, NULL) IS NOT NULL")
        unmatched = self._admit(unmatched.drop("alarms"), columns)
        return unmatched.union(ranked.select(unmatched.columns))

    def evidence(self, *columns: str) -> DataFrame:
        """Return the matched candidates with their verdicts, once per tenant of the incident."""
        return self.scope.covering(self._weigh(self.met_offers(*columns)), "alarm_crib")

    def alarms_with_latest_issue(self, *columns: str) -> DataFrame:
        """As-of join each employee/bin key's alarm timestamps to the latest ledger `issue`."""
        inputs = self.alarms, self.transactions, self.masters, self.rules
        return find_latest_issue_before(*inputs, *columns, cuts=self.burst_cuts)

    def balance(self) -> DataFrame:
        """Return one row per tenant and incident, with its counts."""
        balance = compute_incident_balances(
            self.incidents, self.met_offers(), self.incident_key
        )
        return self.scope.covering(balance.withColumnRenamed("alarm_crib", "crib"))

    def report(self, *columns: str) -> DataFrame:
        """Return one row per tenant, report date and labelled transaction.

        Args:
            columns: The detail columns to include; all by default. Omitted columns are neither
                read nor shuffled.
        """
        columns = columns or tuple(TRANSACTION_DETAIL)
        candidates = self.marked_offers(*_required_ledger_columns(columns))
        labelled = label_candidates(
            candidates, self.scope, list_twice=self.rules.legacy
        )
        formatted = format_report_details(labelled, columns, self.rules.legacy)
        return formatted.selectExpr("tenant_id", *self._report_key, *columns, "outcome")

    def no_drops(self, *columns: str) -> DataFrame:
        """Return the issues that still need cancelling, with `report`'s details and `pending`."""
        columns = columns or tuple(TRANSACTION_DETAIL)
        chosen = self.evidence(*_required_ledger_columns(columns)).where(
            "verdict = 'chosen'"
        )
        formatted = format_report_details(
            chosen.withColumn("outcome", F.lit(NO_DROP)), columns, self.rules.legacy
        )
        return formatted.selectExpr("tenant_id", "report_date", *columns, "pending")

    def for_each_tenant(self, calendar: DataFrame, *columns: str) -> DataFrame:
        """Cross join each active `tenant_id` and its roster `columns` with the days or runs."""
        return cross_join_calendar(self.tenants.select("tenant_id", *columns), calendar)

    def totals(self) -> DataFrame:
        """Return the four totals per tenant and day, including scheduled days with no activity."""
        # Pre-aggregate candidates that will get the same labels before fanning out to tenants.
        aggregated = (
            self.marked_offers("quantity")
            .groupBy(*self._report_key, "alarm_crib", "booked_crib", "role")
            .agg(F.sum(units()).alias("quantity"))
        )
        labelled = label_candidates(
            aggregated, self.scope, list_twice=self.rules.legacy
        )
        expected_keys = self.for_each_tenant(self.runs.select(*self._report_key))
        return aggregate_outcomes(labelled, expected_keys).drop("report_rows")

    @property
    def _report_key(self) -> list[str]:
        return [
            column for column in self.incident_key if column not in EMPLOYEE_BIN_KEY
        ]

    @cached_property
    def _overview(self) -> TransactionStats:
        """Statistics from a single scan of the relevant versions, including superseded ones."""
        versions = self.tables["crib_transactions"]
        predicate = self.relevant_versions()
        if predicate is None:
            return collect_transaction_stats(
                versions, LEDGER_EMPLOYEE_BIN_KEY, self.more_figures
            )
        return collect_transaction_stats(
            versions.where(predicate),
            LEDGER_EMPLOYEE_BIN_KEY,
            (*EXTENT_AGGREGATES, *self.more_figures),
        )

    def _find_cuts(self) -> list[SplitPoint]:
        return self._overview.cuts

    def _matchable(self) -> DataFrame:
        return self.transactions.withColumnRenamed("issued_to", "employee_id")

    def _transactions_with(self, *columns: str) -> DataFrame:
        transactions = self._matchable()
        required_columns = (*_MATCHING_COLUMNS, *columns)
        return transactions.selectExpr(
            *(column for column in transactions.columns if column in required_columns)
        )

    def _admit(self, candidates: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        return self.masters.admit(candidates).selectExpr(
            *dict.fromkeys((*candidates.columns, *columns))
        )

    def _weigh(self, matched: DataFrame) -> DataFrame:
        return rank_candidates(matched, self.incident_key, self.burst_cuts)


def _required_ledger_columns(detail_columns: tuple[str, ...]) -> list[str]:
    """Map report detail columns to the ledger columns they are derived from."""
    return ["station_crib" if column == "crib" else column for column in detail_columns]
