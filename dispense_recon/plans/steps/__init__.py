"""Standalone queries for each step of the reconciliation.

Use them to debug a reported figure by tracing where its rows came from or were filtered out. They
are thin views over the same operators that the jobs run.
"""
