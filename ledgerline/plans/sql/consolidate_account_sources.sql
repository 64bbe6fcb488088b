WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_system, customer_id ORDER BY _modified DESC) AS rn
        FROM (SELECT regexp_replace(source_system, '^\s+|\s+$', '', 'g') AS source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id,
                     regexp_replace(company, '^\s+|\s+$', '', 'g') AS company, regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS customer_name, regexp_replace(customer_type, '^\s+|\s+$', '', 'g') AS customer_type, regexp_replace(address, '^\s+|\s+$', '', 'g') AS address, regexp_replace(city, '^\s+|\s+$', '', 'g') AS city, regexp_replace(state, '^\s+|\s+$', '', 'g') AS state, regexp_replace(postal_code, '^\s+|\s+$', '', 'g') AS postal_code, regexp_replace(country, '^\s+|\s+$', '', 'g') AS country, regexp_replace(credit_limit, '^\s+|\s+$', '', 'g') AS credit_limit, regexp_replace(phone, '^\s+|\s+$', '', 'g') AS phone, regexp_replace(created_on, '^\s+|\s+$', '', 'g') AS created_on, regexp_replace(parent_customer_id, '^\s+|\s+$', '', 'g') AS parent_customer_id, regexp_replace(is_active, '^\s+|\s+$', '', 'g') AS is_active, _modified, _deleted FROM accounts_raw )) WHERE rn = 1)
SELECT sha256(source_system || '||' || customer_id) AS _id, source_system AS _source, customer_id AS account_id,
       customer_name AS name, _deleted FROM b WHERE source_system IN ('COL', 'KGD', 'EBS')
UNION ALL SELECT '0', 'DEFAULT', 'unknown', 'unknown', false
