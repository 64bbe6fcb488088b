WITH acc AS (SELECT source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id, regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS customer_name,
                    _modified, _deleted FROM accounts_raw),
months AS (SELECT CAST(unnest(generate_series(DATE '2023-02-01', DATE '2025-07-01', INTERVAL 1 MONTH)) AS DATE) AS m),
state AS (SELECT m, a.*, row_number() OVER (PARTITION BY m, source_system, customer_id ORDER BY _modified DESC) AS rn
          FROM months JOIN acc a ON a._modified < CAST(m AS TIMESTAMPTZ))
SELECT CAST(m - INTERVAL 1 MONTH AS DATE) AS _archive, source_system, customer_id, customer_name, _modified
FROM state WHERE rn = 1 AND NOT _deleted
