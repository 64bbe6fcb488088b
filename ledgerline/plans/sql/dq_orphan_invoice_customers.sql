WITH a AS (SELECT DISTINCT source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id FROM accounts_raw)
SELECT h.invoice_id, h.source_system, h.customer_id, h.date_invoiced FROM invoice_headers h
WHERE NOT h._deleted AND NOT EXISTS (SELECT 1 FROM a WHERE a.source_system = h.source_system AND a.customer_id = regexp_replace(h.customer_id, '^\s+|\s+$', '', 'g'))
