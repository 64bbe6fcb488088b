WITH early AS (SELECT DISTINCT source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id FROM accounts_raw WHERE _modified < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
al AS (SELECT DISTINCT source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id FROM accounts_raw),
f AS (SELECT h.invoice_id, h.source_system, regexp_replace(h.customer_id, '^\s+|\s+$', '', 'g') AS cid,
             CASE WHEN e.customer_id IS NOT NULL THEN sha256(h.source_system || '||' || regexp_replace(h.customer_id, '^\s+|\s+$', '', 'g')) ELSE '0' END AS k0
      FROM invoice_headers h LEFT JOIN early e ON e.source_system = h.source_system AND e.customer_id = regexp_replace(h.customer_id, '^\s+|\s+$', '', 'g'))
SELECT f.invoice_id,
       CASE WHEN f.k0 = '0' AND a.customer_id IS NOT NULL THEN sha256(f.source_system || '||' || f.cid) ELSE f.k0 END AS customer_key,
       f.k0 = '0' AND a.customer_id IS NOT NULL AS repaired
FROM f LEFT JOIN al a ON a.source_system = f.source_system AND a.customer_id = f.cid
