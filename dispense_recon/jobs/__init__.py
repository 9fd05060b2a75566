"""Idempotent batch jobs that write tables to an output directory.

Each module defines a job, which takes the source tables and an output directory, and a
`(spark, source)` query that runs the job in a scratch directory and returns its output.
"""
