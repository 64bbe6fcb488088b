SELECT source_system, max(_modified) AS mark FROM invoice_headers GROUP BY source_system
