WITH lc AS (SELECT DISTINCT invoice_id FROM invoice_lines WHERE _modified >= TIMESTAMPTZ '2025-03-01 00:00:00+00')
SELECT h.invoice_id, h._modified >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AS header_changed, lc.invoice_id IS NOT NULL AS lines_changed
FROM invoice_headers h LEFT JOIN lc USING (invoice_id)
WHERE h._modified >= TIMESTAMPTZ '2025-03-01 00:00:00+00' OR lc.invoice_id IS NOT NULL
