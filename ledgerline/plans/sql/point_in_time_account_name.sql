WITH v0 AS (SELECT DISTINCT * FROM accounts_raw),
v AS (SELECT source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id, regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS customer_name, _modified, CAST(_modified AS DATE) AS valid_from FROM v0),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_system, customer_id, valid_from ORDER BY _modified DESC) AS rn FROM v) WHERE rn = 1),
iv AS (SELECT *, coalesce(CAST(lead(valid_from) OVER (PARTITION BY source_system, customer_id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE), DATE '2999-12-12') AS valid_to FROM p)
SELECT h.invoice_id, iv.customer_name FROM invoice_headers h
LEFT JOIN iv ON iv.source_system = h.source_system AND iv.customer_id = regexp_replace(h.customer_id, '^\s+|\s+$', '', 'g') AND h.date_invoiced BETWEEN iv.valid_from AND iv.valid_to
