SELECT source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id, max(_modified) AS _modified, count(*) AS dup_count FROM accounts_raw GROUP BY ALL
