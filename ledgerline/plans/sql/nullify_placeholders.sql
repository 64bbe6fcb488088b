SELECT CASE WHEN lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN lower(regexp_replace(source_system, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE source_system END AS source_system, CASE WHEN lower(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE customer_name END AS customer_name, CASE WHEN lower(regexp_replace(customer_type, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE customer_type END AS customer_type, CASE WHEN lower(regexp_replace(postal_code, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE postal_code END AS postal_code, CASE WHEN lower(regexp_replace(credit_limit, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE credit_limit END AS credit_limit, _modified
FROM accounts_raw
