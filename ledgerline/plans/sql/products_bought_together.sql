WITH lines AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) = 1),
sold AS (SELECT DISTINCT invoice_id, product_id FROM lines JOIN invoice_headers h USING (invoice_id) WHERE NOT h._deleted AND line_type = 'SALE'),
each AS (SELECT product_id, count(*) AS n FROM sold GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS invoices_together
          FROM sold a JOIN sold b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT p.*, invoices_together * (SELECT count(DISTINCT invoice_id) FROM sold)::DOUBLE / a.n / b.n AS lift
FROM pairs p JOIN each a ON a.product_id = product_a JOIN each b ON b.product_id = product_b
