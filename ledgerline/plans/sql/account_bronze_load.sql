WITH c AS (SELECT CASE WHEN lower(regexp_replace(source_system, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(source_system, '^\s+|\s+$', '', 'g') END AS source_system, regexp_replace(CASE WHEN lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(customer_id, '^\s+|\s+$', '', 'g') END, '\.0$', '') AS customer_id,
                  CASE WHEN lower(regexp_replace(company, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(company, '^\s+|\s+$', '', 'g') END AS company, CASE WHEN lower(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(customer_name, '^\s+|\s+$', '', 'g') END AS customer_name, CASE WHEN lower(regexp_replace(customer_type, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(customer_type, '^\s+|\s+$', '', 'g') END AS customer_type, CASE WHEN lower(regexp_replace(address, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(address, '^\s+|\s+$', '', 'g') END AS address, CASE WHEN lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(city, '^\s+|\s+$', '', 'g') END AS city, CASE WHEN lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(state, '^\s+|\s+$', '', 'g') END AS state, CASE WHEN lower(regexp_replace(postal_code, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(postal_code, '^\s+|\s+$', '', 'g') END AS postal_code, CASE WHEN lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(country, '^\s+|\s+$', '', 'g') END AS country, CASE WHEN lower(regexp_replace(credit_limit, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(credit_limit, '^\s+|\s+$', '', 'g') END AS credit_limit, CASE WHEN lower(regexp_replace(phone, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(phone, '^\s+|\s+$', '', 'g') END AS phone, CASE WHEN lower(regexp_replace(created_on, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(created_on, '^\s+|\s+$', '', 'g') END AS created_on, CASE WHEN lower(regexp_replace(parent_customer_id, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(parent_customer_id, '^\s+|\s+$', '', 'g') END AS parent_customer_id, CASE WHEN lower(regexp_replace(is_active, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(is_active, '^\s+|\s+$', '', 'g') END AS is_active, _modified, _deleted FROM accounts_raw)
SELECT source_system, customer_id, company, customer_name, customer_type, address, city, state, postal_code, country, credit_limit, phone, created_on, parent_customer_id, is_active, _modified, _deleted
FROM (SELECT *, row_number() OVER (PARTITION BY source_system, customer_id ORDER BY _modified DESC) AS rn FROM c) WHERE rn = 1
