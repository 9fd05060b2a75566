"""Audit queries for the reports and their underlying transactions."""
