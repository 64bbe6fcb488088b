WITH x AS (SELECT source_system, customer_id, customer_type, lower(regexp_replace(customer_type, '^\s+|\s+$', '', 'g')) AS k FROM accounts_raw)
SELECT source_system, customer_id, customer_type AS customer_type_raw,
       CASE k WHEN 'hospital' THEN 'HOSPITAL' WHEN 'clinic' THEN 'CLINIC' WHEN 'distributor' THEN 'DISTRIBUTOR'
              WHEN 'government' THEN 'GOVERNMENT' WHEN 'n/a' THEN NULL ELSE 'OTHER' END AS customer_type
FROM x
