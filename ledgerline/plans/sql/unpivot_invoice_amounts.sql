SELECT invoice_id, 'total_amount' AS measure, total_amount AS value FROM invoice_headers
UNION ALL SELECT invoice_id, 'settlement_discount', settlement_discount FROM invoice_headers
UNION ALL SELECT invoice_id, 'exchange_spot_rate', exchange_spot_rate FROM invoice_headers
