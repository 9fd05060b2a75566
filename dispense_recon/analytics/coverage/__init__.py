"""Checks that the manually maintained roster routes dispenser activity to the right tenants."""
