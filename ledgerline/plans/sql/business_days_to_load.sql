WITH x AS (SELECT invoice_id, date_invoiced, CAST(_modified AS DATE) AS load_date FROM invoice_headers)
SELECT invoice_id, date_invoiced, load_date,
       CAST((5 * floor(datediff('day', DATE '1900-01-01', load_date) / 7) + least(isodow(load_date) - 1, 5))
          - (5 * floor(datediff('day', DATE '1900-01-01', date_invoiced) / 7) + least(isodow(date_invoiced) - 1, 5)) AS INTEGER) AS load_days,
       (5 * floor(datediff('day', DATE '1900-01-01', load_date) / 7) + least(isodow(load_date) - 1, 5))
          - (5 * floor(datediff('day', DATE '1900-01-01', date_invoiced) / 7) + least(isodow(date_invoiced) - 1, 5)) > 10 AS late
FROM x
