WITH lines AS (
    SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) AS rn
                   FROM invoice_lines l) WHERE rn = 1), live AS (
    SELECT l.*, h.source_system, h.customer_id, h.date_invoiced, h.ship_to_state, h.settlement_discount
    FROM lines l JOIN invoice_headers h USING (invoice_id) WHERE NOT h._deleted)
, g AS (SELECT CAST(date_trunc('month', date_invoiced) AS DATE) AS month, p.product_line,
               sum(CASE WHEN line_type = 'SALE' THEN coalesce(quantity, 0) ELSE 0 END) AS sold,
               -sum(CASE WHEN line_type = 'RETURN' THEN coalesce(quantity, 0) ELSE 0 END) AS returned
        FROM live LEFT JOIN products p USING (product_id) GROUP BY ALL)
SELECT month, product_line, sold, returned, CASE WHEN sold <> 0 THEN CAST(returned AS DOUBLE) / CAST(sold AS DOUBLE) END AS ratio
FROM g WHERE sold = 0 OR CAST(returned AS DOUBLE) / CAST(sold AS DOUBLE) < 0.01 OR CAST(returned AS DOUBLE) / CAST(sold AS DOUBLE) > 0.15
