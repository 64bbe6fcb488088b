WITH lines AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) = 1)
SELECT CAST(date_trunc('month', date_invoiced) AS DATE) AS month, count(*) AS line_count, sum(line_amount) AS line_amount,
       bool_or(l._modified >= TIMESTAMPTZ '2025-06-01 00:00:00+00') AS rewritten
FROM lines l JOIN invoice_headers h USING (invoice_id) WHERE NOT h._deleted GROUP BY 1
