WITH lines AS (
    SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) AS rn
                   FROM invoice_lines l) WHERE rn = 1), live AS (
    SELECT l.*, h.source_system, h.customer_id, h.date_invoiced, h.ship_to_state, h.settlement_discount
    FROM lines l JOIN invoice_headers h USING (invoice_id) WHERE NOT h._deleted)
, q AS (SELECT source_system, customer_id, product_id, sum(coalesce(quantity, 0)) AS qty FROM live
        WHERE line_type = 'SALE' AND customer_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source_system, customer_id ORDER BY qty DESC, product_id) AS rn FROM q)
SELECT source_system, customer_id, max(product_id) FILTER (WHERE rn = 1) AS product_1,
       max(product_id) FILTER (WHERE rn = 2) AS product_2, max(product_id) FILTER (WHERE rn = 3) AS product_3
FROM r GROUP BY ALL
