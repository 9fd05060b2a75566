"""Reconciliation variants: point-in-time, restricted to a crib set, and with normalised keys."""

from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispense_recon.crib_sets import Cribs, CribSet
from dispense_recon.days import ALL_DAYS, Days
from dispense_recon.functions.cribs import crib_number
from dispense_recon.functions.text import fold_key
from dispense_recon.operators.alarms import INCIDENT, EMPLOYEE_BIN_KEY
from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.matching import (
    expand_to_report_dates,
    eligible_report_dates,
)
from dispense_recon.operators.versions import get_versions_for_runs
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.sources.tables import SourceTables


class PointInTimeReconciliation(Reconciliation):
    """Reconcile each scheduled run's report date using only the rows received by its run time.

    All runs share one plan in which `run_id` is part of the incident key, so `report()` includes
    that column too. The run time replaces the horizon as the cutoff for cancellations.

    Args:
        runs: DataFrame with `run_id`, `run_ts` and `report_date`.
    """

    incident_key = ("run_id", *INCIDENT)

    def __init__(
        self, tables: SourceTables, runs: DataFrame, rules: Rules = DEFAULT_RULES
    ) -> None:
        days = Days.found_in(runs, "report_date")
        super().__init__(tables, replace(rules, cancel_horizon_hours=None), days)
        self.runs = runs

    def accepted_alarms(self) -> DataFrame:
        """Return each alarm once per run to which it is visible."""
        return self._seen_by_runs(super().accepted_alarms())

    def relevant_versions(self) -> Column:
        """Return a predicate for versions from the first day on, received by the last run's day."""
        until_last_run = Days.between(last=self.days.ends[1]).widened(
            0, self.rules.lag_days
        )
        return super().relevant_versions() & until_last_run.has_time("received_ts")

    @cached_property
    def transactions(self) -> DataFrame:
        """Every version that was current for at least one run, with the time it was superseded."""
        return get_versions_for_runs(self.versions, self.runs)

    def offers(self, *columns: str) -> DataFrame:
        """Return open issues and cancellations, once per run for which they are eligible."""
        first_day, last_day = self.days.ends
        # Runs for earlier report dates were triggered before the cancellation was received.
        earliest = f"greatest(CAST(received_ts AS DATE) - {self.rules.lag_days}, DATE'{first_day}')"
        latest = f"least(CAST(trans_ts AS DATE), DATE'{last_day}')"
        cancel_dates = (
            f"IF({earliest} <= {latest}, sequence({earliest}, {latest}), array())"
        )
        versions = self._transactions_with(*columns, "received_ts", "superseded_ts")
        return (
            self._seen_by_runs(
                expand_to_report_dates(
                    versions,
                    eligible_report_dates(self.rules, cancel_dates),
                    self.rules,
                )
            )
            .where("superseded_ts IS NULL OR run_ts < superseded_ts")
            .drop("received_ts", "superseded_ts", "run_ts")
        )

    def _seen_by_runs(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.runs, ["report_date"]).where(
            "received_ts <= run_ts"
        )


class CribSetReconciliation(Reconciliation):
    """Reconcile one day for a set of cribs, treated as a single tenant. The roster is not read.

    Args:
        cribs: A crib number, several crib numbers, or a string such as `"1-12,40"`.
    """

    def __init__(
        self,
        tables: SourceTables,
        cribs: Cribs,
        day: date,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self.cribs = CribSet.of(cribs)
        first_crib, last_crib = self.cribs.ends
        synthetic_roster = tables.spark.sql(
            f"SELECT 0L tenant_id, '{first_crib}-{last_crib}' crib_spec, 0 inactive"
        )
        super().__init__(
            tables.substituting(tenants=synthetic_roster), rules, Days.of([day])
        )

    def accepted_alarms(self) -> DataFrame:
        """Return the day's alarms for the selected cribs."""
        return super().accepted_alarms().where(self.cribs.covers(F.col("crib")))

    def relevant_versions(self) -> Column:
        """Return a predicate for versions around the day whose crib or bin is in the crib set."""
        in_crib_set = self.cribs.covers(F.col("crib")) | self.cribs.covers(
            crib_number("crib_bin")
        )
        return super().relevant_versions() & in_crib_set

    def marked_offers(self, *columns: str) -> DataFrame:
        """Return the candidates, with `booked_crib` set to null outside the crib set.

        A candidate booked in a gap between the cribs counts only if allocated to an incident.
        """
        booked_crib = F.when(
            self.cribs.covers(F.col("booked_crib")), F.col("booked_crib")
        )
        return super().marked_offers(*columns).withColumn("booked_crib", booked_crib)


class LooseKeyReconciliation(Reconciliation):
    """Reconcile with normalised keys, like a database that ignores case and trailing spaces."""

    _FOLDED = {
        "crib_transactions": ("issued_to", "item", "crib_bin", "trans_type"),
        "employees": ("employee_id",),
        "inventory": ("item",),
        "stations": ("crib_bin",),
    }

    def __init__(
        self, tables: SourceTables, rules: Rules = DEFAULT_RULES, days: Days = ALL_DAYS
    ) -> None:
        normalised_tables = {
            name: tables[name].withColumns({key: fold_key(key) for key in keys})
            for name, keys in self._FOLDED.items()
        }
        program_name = F.lit(rules.program_name)
        log = tables.log(days).where(fold_key("program_name") == fold_key(program_name))
        normalised_tables["event_log"] = log.withColumn("program_name", program_name)
        super().__init__(tables.substituting(**normalised_tables), rules, days)

    def accepted_alarms(self) -> DataFrame:
        """Return the alarms with normalised keys. Their messages are still matched exactly."""
        return (
            super()
            .accepted_alarms()
            .withColumns({key: fold_key(key) for key in EMPLOYEE_BIN_KEY})
        )
