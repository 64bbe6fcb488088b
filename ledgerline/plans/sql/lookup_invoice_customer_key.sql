WITH nk AS (SELECT DISTINCT source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id FROM accounts_raw),
n AS (SELECT source_system, customer_id, row_number() OVER (PARTITION BY source_system ORDER BY sha256(source_system || '||' || customer_id)) AS id FROM nk)
SELECT h.invoice_id, h.source_system, h.customer_id, coalesce(lower(n.source_system) || '-' || CAST(n.id AS VARCHAR), '0') AS customer_key
FROM invoice_headers h LEFT JOIN n ON n.source_system = h.source_system AND n.customer_id = regexp_replace(h.customer_id, '^\s+|\s+$', '', 'g')
