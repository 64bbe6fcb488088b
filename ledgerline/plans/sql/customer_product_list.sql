WITH lines AS (
    SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) AS rn
                   FROM invoice_lines l) WHERE rn = 1), live AS (
    SELECT l.*, h.source_system, h.customer_id, h.date_invoiced, h.ship_to_state, h.settlement_discount
    FROM lines l JOIN invoice_headers h USING (invoice_id) WHERE NOT h._deleted)
, p AS (SELECT source_system, customer_id, list_sort(list_distinct(list(product_id))) AS products FROM live
        WHERE line_type = 'SALE' AND customer_id IS NOT NULL GROUP BY ALL)
SELECT source_system, customer_id, products, array_to_string(products, ', ') AS product_list, CAST(len(products) AS INTEGER) AS product_count FROM p
