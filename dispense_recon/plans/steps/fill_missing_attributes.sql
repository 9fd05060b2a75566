-- Cleaned employee attributes of the ledger.
SELECT trans_number, cost_center, job_role FROM ${ledger_build}
