SELECT invoice_id, date_invoiced,
       CAST(CASE isodow(date_invoiced) WHEN 6 THEN date_invoiced + 2 WHEN 7 THEN date_invoiced + 1 ELSE date_invoiced END AS DATE) AS business_date
FROM invoice_headers
