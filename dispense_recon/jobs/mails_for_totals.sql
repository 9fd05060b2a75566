-- Each row of the enclosing statement's `totals`, with its mail.
WITH mails AS (
    SELECT o.*, coalesce(t.tenant_name, '') AS name, t.emails,
           CAST(o.report_date AS VARCHAR) AS day,
           (SELECT html FROM mail_templates WHERE template_name = 'daily') AS html
    FROM totals AS o
    JOIN ${active_tenants} AS t USING (tenant_id)
), slotted AS (
    SELECT *,
           MAP {
               'tenant': replace(replace(replace(name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
               'day': day,
               'day2': day,
               'delivered': CAST(delivered_qty AS VARCHAR),
               'no_drop': CAST(no_drop_qty AS VARCHAR),
               'cancelled_no_drop': CAST(cancelled_no_drop_qty AS VARCHAR),
               'cancelled_other': CAST(cancelled_other_qty AS VARCHAR)
           } AS slots
    FROM mails
)
SELECT *,
       coalesce(string_split(emails, ','), []) AS recipients,
       coalesce(emails, '') AS to_header,
       'RELATORIO ESPECIAL DE FLUXO - ' || name || ' - ' || day AS subject,
       list_reduce(
           list_prepend(html, map_keys(slots)),
           lambda body, slot: CASE
               WHEN regexp_matches(body, '(?s)<' || slot || '>.*?</' || slot || '>')
               THEN regexp_replace(
                   body, '(?s)<' || slot || '>.*?</' || slot || '>', replace(slots[slot], '\', '\\')
               )
           END
       ) AS html_body,
       'RelatorioEspFluxo' || day AS report_name
FROM slotted
