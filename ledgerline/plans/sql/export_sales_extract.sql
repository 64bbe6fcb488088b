WITH lines AS (
    SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) AS rn
                   FROM invoice_lines l) WHERE rn = 1), live AS (
    SELECT l.*, h.source_system, h.customer_id, h.date_invoiced, h.ship_to_state, h.settlement_discount
    FROM lines l JOIN invoice_headers h USING (invoice_id) WHERE NOT h._deleted)
SELECT CAST(date_trunc('month', date_invoiced) AS DATE) AS month, product_id,
       sum(CASE WHEN line_type IN ('SALE', 'RETURN') THEN coalesce(quantity, 0) ELSE 0 END) AS quantity, sum(line_amount) AS amount
FROM live GROUP BY ALL
