SELECT row_number() OVER (ORDER BY date_invoiced, invoice_id) AS register_no,
       invoice_id, invoice_number, date_invoiced, currency, total_amount,
       sum(total_amount) OVER (PARTITION BY currency ORDER BY date_invoiced, invoice_id
                               ROWS UNBOUNDED PRECEDING) AS running_total
FROM invoice_headers
WHERE NOT _deleted
