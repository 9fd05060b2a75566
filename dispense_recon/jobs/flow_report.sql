-- Transactions that an incident claims, and the tenant's other transactions of the day.
WITH claimed AS (
    SELECT tenant_id, report_date, trans_number,
           CASE verdict WHEN 'chosen' THEN 'NAO QUEDA' ELSE 'CANCELADO POR NAO QUEDA' END AS outcome
    FROM ${match_evidence}
    WHERE verdict IN ('chosen', 'cancellation')
), labelled AS (
    SELECT * FROM claimed
    UNION ALL
    SELECT tenant_id, report_date, trans_number,
           CASE WHEN is_open_issue THEN 'ENTREGUE' ELSE 'CANCELADO' END
    FROM ${booked_transactions} AS b
    ANTI JOIN claimed USING (tenant_id, report_date, trans_number)
)
SELECT r.tenant_id, r.report_date, s.*, r.outcome
FROM labelled AS r
JOIN ${shown_ledger} AS s ON s.trans_number = r.trans_number
