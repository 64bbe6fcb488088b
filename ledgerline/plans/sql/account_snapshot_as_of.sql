WITH acc AS (SELECT source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id, regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS customer_name, _modified, _deleted
             FROM accounts_raw WHERE _modified <= TIMESTAMPTZ '2024-06-30 00:00:00+00'),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_system, customer_id ORDER BY _modified DESC) AS rn FROM acc) WHERE rn = 1)
SELECT source_system, customer_id, customer_name, _modified FROM b WHERE NOT _deleted
