WITH acc AS (SELECT source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id, CASE WHEN lower(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(customer_name, '^\s+|\s+$', '', 'g') END AS customer_name,
                    CASE WHEN lower(regexp_replace(parent_customer_id, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(parent_customer_id, '^\s+|\s+$', '', 'g') END AS parent_customer_id, _modified FROM accounts_raw),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_system, customer_id ORDER BY _modified DESC) AS rn FROM acc) WHERE rn = 1)
SELECT c.source_system, c.customer_id, c.parent_customer_id, p.customer_name AS parent_name
FROM b c LEFT JOIN b p ON p.source_system = c.source_system AND p.customer_id = c.parent_customer_id
