WITH RECURSIVE run AS (SELECT unnest([DATE '2025-05-01', DATE '2025-06-01', DATE '2025-07-01', DATE '2025-08-01']) AS run_date, unnest([1, 2, 3, 4]) AS n),
newest AS (SELECT n, run_date, l.* FROM run JOIN (SELECT DISTINCT * FROM sales_order_lines) l ON l._modified < run_date
           QUALIFY row_number() OVER (PARTITION BY n, order_line_id ORDER BY _modified DESC) = 1),
content AS (SELECT n, run_date, order_number, product_id, request_date, sum(coalesce(quantity_backordered, 0)) AS quantity FROM newest
            WHERE NOT _deleted AND coalesce(upper(line_status), '') NOT IN ('CLOSED', 'CANCELLED') GROUP BY ALL HAVING quantity <> 0),
whole AS (SELECT n, order_number, list((product_id, request_date, quantity) ORDER BY product_id, request_date) AS rows FROM content GROUP BY ALL),
sent AS (SELECT n, order_number, rows IS DISTINCT FROM lag(rows) OVER (PARTITION BY order_number ORDER BY n) AS changed FROM whole)
SELECT c.run_date, c.order_number, c.product_id, c.request_date, c.quantity
FROM content c JOIN sent s ON s.n = c.n AND s.order_number = c.order_number AND s.changed
