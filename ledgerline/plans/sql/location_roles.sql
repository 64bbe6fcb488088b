WITH acc AS (SELECT source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id, CASE WHEN lower(regexp_replace(address, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(address, '^\s+|\s+$', '', 'g') END AS address, CASE WHEN lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(city, '^\s+|\s+$', '', 'g') END AS city,
                    CASE WHEN lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(state, '^\s+|\s+$', '', 'g') END AS state, CASE WHEN lower(regexp_replace(postal_code, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(postal_code, '^\s+|\s+$', '', 'g') END AS postal_code, _modified, _deleted,
                    regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS n FROM accounts_raw),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_system, customer_id ORDER BY _modified DESC) AS rn FROM acc) WHERE rn = 1)
SELECT source_system, customer_id, unnest(['BILL_TO', 'SHIP_TO', 'SOLD_TO']) AS role, address, city, upper(state) AS state, postal_code
FROM b WHERE NOT _deleted AND address IS NOT NULL
