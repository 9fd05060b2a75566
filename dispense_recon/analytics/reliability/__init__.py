"""Reliability analytics: no-drop rates, affected employees and time to resolution."""
