-- The bin names in alarms, with their cribs.
SELECT DISTINCT crib_bin, crib FROM ${parsed_alarms}
