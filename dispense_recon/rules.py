"""Configurable business rules for the reconciliation."""

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Settings for detecting alarms and matching them to transactions.

    Attributes:
        program_name: The program whose log rows can be alarms.
        alarm_prefix: The prefix that identifies an alarm message.
        employee_token: Zero-based index of the employee ID among a message's tokens.
        lag_days: Number of days between a report date and the scheduled run that reports it.
        lookback_hours: Hours before midnight to search for an issue if the alarm's day has none.
        cancel_horizon_hours: Hours from the start of the alarm's day within which a cancellation
            matches the alarm. With `None` there is no limit, so a rerun can change an old report.
        legacy: Produce the legacy layout. It also lists a no-drop as delivered, ends the day at
            exactly 23:59:59, and cleans employee attributes differently for each outcome.
    """

    program_name: str = "dispenser"
    alarm_prefix: str = "No Drop detected"
    employee_token: int = 8
    lag_days: int = 2
    lookback_hours: int = 2
    cancel_horizon_hours: int | None = 48
    legacy: bool = False

    def __post_init__(self) -> None:
        if self.employee_token < 0 or self.lag_days < 0:
            raise ValueError("employee_token and lag_days must not be negative")
        if not 0 <= self.lookback_hours <= 24:
            raise ValueError("lookback_hours must lie between 0 and 24")
        if self.cancel_horizon_hours is not None and self.cancel_horizon_hours < 24:
            raise ValueError("cancel_horizon_hours must cover the alarm's own day")

    @property
    def days_before(self) -> int:
        """Number of days the transaction window extends before a report date."""
        return math.ceil(self.lookback_hours / 24)

    @property
    def days_after(self) -> int | None:
        """Number of days the transaction window extends past a report date; `None` if unbounded."""
        if self.cancel_horizon_hours is None:
            return None
        return math.ceil(self.cancel_horizon_hours / 24) - 1


DEFAULT_RULES = Rules()
