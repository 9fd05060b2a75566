"""Read-only reconciliation analytics, grouped by topic. Each query takes `(spark, source)`."""
