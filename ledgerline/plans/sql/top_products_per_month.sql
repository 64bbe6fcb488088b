WITH lines AS (
    SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) AS rn
                   FROM invoice_lines l) WHERE rn = 1), live AS (
    SELECT l.*, h.source_system, h.customer_id, h.date_invoiced, h.ship_to_state, h.settlement_discount
    FROM lines l JOIN invoice_headers h USING (invoice_id) WHERE NOT h._deleted)
, u AS (SELECT CAST(date_trunc('month', date_invoiced) AS DATE) AS month, product_id, sum(coalesce(quantity, 0)) AS units
        FROM live WHERE line_type = 'SALE' GROUP BY ALL)
SELECT month, product_id, units, CAST(rank() OVER (PARTITION BY month ORDER BY units DESC) AS INTEGER) AS rank FROM u QUALIFY rank <= 5
