"""Models trained on the ledger and the event log. Each query takes `(spark, source)`."""
