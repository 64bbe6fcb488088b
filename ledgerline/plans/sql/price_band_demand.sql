WITH l AS (SELECT DISTINCT l.* FROM invoice_lines l JOIN invoice_headers h USING (invoice_id) WHERE NOT h._deleted
           QUALIFY l._modified = max(l._modified) OVER (PARTITION BY l.invoice_id, l.line_no)),
u AS (SELECT l.* FROM l JOIN invoice_headers h USING (invoice_id) WHERE h.currency = 'USD' AND l.line_type = 'SALE')
SELECT p.product_id, p.list_price, count(u.invoice_id) AS lines, coalesce(sum(u.quantity), 0) AS quantity,
       count(u.invoice_id) FILTER (u.product_id = p.product_id) AS own_lines
FROM products p LEFT JOIN u ON u.unit_price BETWEEN p.list_price * 0.9 AND p.list_price * 1.1
WHERE p.list_price IS NOT NULL GROUP BY p.product_id, p.list_price
