"""Consumption analytics by tenant, employee and item."""
