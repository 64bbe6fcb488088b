SELECT invoice_id, date_invoiced, _deleted FROM invoice_headers WHERE date_invoiced >= DATE '2024-06-01'
