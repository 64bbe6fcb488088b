SELECT source_system, count(*) AS total_rows, count(DISTINCT regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '')) AS distinct_keys,
       count(*) = count(DISTINCT regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '')) AS is_unique FROM accounts_raw GROUP BY ALL
