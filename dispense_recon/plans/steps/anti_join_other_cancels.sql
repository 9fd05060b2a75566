-- Cancellations that no incident explains.
SELECT tenant_id, report_date, trans_number, trans_ts, quantity
FROM ${day_cancellations} AS c
ANTI JOIN ${join_explained_cancels} AS e USING (tenant_id, report_date, trans_number)
