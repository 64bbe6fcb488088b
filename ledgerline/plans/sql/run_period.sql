SELECT DISTINCT date_invoiced AS run_date,
       CAST(CASE WHEN day(date_invoiced) < 5 THEN date_trunc('month', date_invoiced) - INTERVAL 1 MONTH
                 ELSE date_trunc('month', date_invoiced) END AS DATE) AS period
FROM invoice_headers
