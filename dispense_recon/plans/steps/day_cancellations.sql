-- Cancellations per tenant and day.
SELECT tenant_id, report_date, employee_id, crib_bin, trans_number, trans_ts, quantity
FROM ${booked_transactions}
WHERE is_cancellation
