WITH b AS (SELECT source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id, arg_max(_deleted, _modified) AS _deleted FROM accounts_raw GROUP BY ALL)
SELECT source_system, count(*) AS rows, count(*) FILTER (WHERE _deleted) AS deleted,
       CAST(round(100.0 * count(*) FILTER (WHERE _deleted) / count(*)) AS INTEGER) AS deleted_pct,
       round(100.0 * count(*) FILTER (WHERE _deleted) / count(*)) > 50 AS failed
FROM b GROUP BY ALL
