SELECT source_system, max(_modified) AS newest, CAST(datediff('day', CAST(max(_modified) AS DATE), DATE '2025-07-01') AS INTEGER) AS age_days,
       datediff('day', CAST(max(_modified) AS DATE), DATE '2025-07-01') > 7 AS stale
FROM invoice_headers GROUP BY source_system
