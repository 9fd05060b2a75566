"""The reconciliation pipeline, composed from the operators, and read-only queries over it."""
