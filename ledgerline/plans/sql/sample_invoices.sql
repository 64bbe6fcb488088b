SELECT invoice_id, source_system, total_amount FROM invoice_headers WHERE starts_with(sha256(CAST(invoice_id AS VARCHAR)), '0')
