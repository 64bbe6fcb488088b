WITH lines AS (
    SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) AS rn
                   FROM invoice_lines l) WHERE rn = 1),
live AS (SELECT l.product_id AS item_id, regexp_replace(l.warehouse, '^\s+|\s+$', '', 'g') AS site, coalesce(l.quantity, 0) AS q,
                datediff('month', DATE '2024-07-01', date_trunc('month', h.date_invoiced)) AS off
         FROM lines l JOIN invoice_headers h USING (invoice_id)
         WHERE NOT h._deleted AND l.line_type = 'SALE'
           AND h.date_invoiced >= DATE '2024-07-01' AND h.date_invoiced < DATE '2025-07-01')
SELECT item_id, site,
       sum(q) FILTER (WHERE off = 0) AS m0,
       sum(q) FILTER (WHERE off = 1) AS m1,
       sum(q) FILTER (WHERE off = 2) AS m2,
       sum(q) FILTER (WHERE off = 3) AS m3,
       sum(q) FILTER (WHERE off = 4) AS m4,
       sum(q) FILTER (WHERE off = 5) AS m5,
       sum(q) FILTER (WHERE off = 6) AS m6,
       sum(q) FILTER (WHERE off = 7) AS m7,
       sum(q) FILTER (WHERE off = 8) AS m8,
       sum(q) FILTER (WHERE off = 9) AS m9,
       sum(q) FILTER (WHERE off = 10) AS m10,
       sum(q) FILTER (WHERE off = 11) AS m11
FROM live GROUP BY ALL
