-- Quantities and units of the ledger.
SELECT trans_number, quantity, units FROM ${ledger_build}
