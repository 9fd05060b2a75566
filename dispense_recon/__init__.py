"""Reconcile vending dispensers' no-drop alarms against their transaction ledger using Spark."""

from dispense_recon.days import ALL_DAYS, Days
from dispense_recon.plans.reconciliation import Reconciliation
from dispense_recon.rules import DEFAULT_RULES, Rules
from dispense_recon.sources.tables import SourceTables

__all__ = [
    "ALL_DAYS",
    "DEFAULT_RULES",
    "Days",
    "Reconciliation",
    "Rules",
    "SourceTables",
]
