WITH newest AS (
    SELECT * REPLACE (regexp_replace(trim(customer_id), '\.0$', '') AS customer_id) FROM accounts_raw
    QUALIFY row_number() OVER (PARTITION BY source_system, regexp_replace(trim(customer_id), '\.0$', '') ORDER BY _modified DESC) = 1),
cleaned AS (
    SELECT source_system, customer_id, list_transform([customer_name, customer_type, address, city, state, postal_code, phone, credit_limit],
               lambda t: CASE WHEN lower(regexp_replace(t, '^\s+|\s+$', '', 'g')) NOT IN ('', 'null', '-', 'n/a', 'not provided', 'not avail')
                         THEN regexp_replace(t, '^\s+|\s+$', '', 'g') END) AS v
    FROM newest WHERE NOT _deleted)
SELECT source_system, customer_id, coalesce(v[1], 'Unknown') AS customer_name, coalesce(v[2], 'Unknown') AS customer_type,
       coalesce(v[3], 'Unknown') AS address, coalesce(v[4], 'Unknown') AS city, coalesce(v[5], 'Unknown') AS state,
       coalesce(v[6], 'Unknown') AS postal_code, coalesce(v[7], 'Unknown') AS phone, coalesce(v[8], '0') AS credit_limit
FROM cleaned WHERE len(list_filter(v[1:7], lambda t: t IS NOT NULL)) >= 6
