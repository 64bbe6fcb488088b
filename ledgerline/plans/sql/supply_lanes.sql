WITH lines AS (
    SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) AS rn
                   FROM invoice_lines l) WHERE rn = 1)
SELECT regexp_replace(l.warehouse, '^\s+|\s+$', '', 'g') AS source_site, coalesce(upper(regexp_replace(h.ship_to_state, '^\s+|\s+$', '', 'g')), 'UNKNOWN') AS destination_state,
       count(*) AS lines, sum(coalesce(l.quantity, 0)) AS quantity, min(h.date_invoiced) AS first_shipped,
       max(h.date_invoiced) AS last_shipped
FROM lines l JOIN invoice_headers h USING (invoice_id)
WHERE NOT h._deleted AND l.line_type = 'SALE'
GROUP BY ALL
