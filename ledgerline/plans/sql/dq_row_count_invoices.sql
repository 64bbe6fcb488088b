SELECT source_system, count(*) AS source_count, count(*) FILTER (WHERE NOT _deleted) AS live_count,
       CAST(floor(count(*) FILTER (WHERE NOT _deleted) * 1.05) AS BIGINT) AS "limit",
       count(*) > floor(count(*) FILTER (WHERE NOT _deleted) * 1.05) AS failed
FROM invoice_headers GROUP BY source_system
