"""Alternative strategies for matching alarms to transactions, to compare with the daily rules."""
