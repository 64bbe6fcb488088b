SELECT * FROM (SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(customer_id, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT 'source_system' AS column_name, count(*) FILTER (WHERE source_system IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(source_system, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT 'company' AS column_name, count(*) FILTER (WHERE company IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(company, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(customer_name, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT 'customer_type' AS column_name, count(*) FILTER (WHERE customer_type IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(customer_type, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT 'address' AS column_name, count(*) FILTER (WHERE address IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(address, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(city, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(state, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT 'postal_code' AS column_name, count(*) FILTER (WHERE postal_code IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(postal_code, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(country, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT 'credit_limit' AS column_name, count(*) FILTER (WHERE credit_limit IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(credit_limit, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT 'phone' AS column_name, count(*) FILTER (WHERE phone IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(phone, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT 'created_on' AS column_name, count(*) FILTER (WHERE created_on IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(created_on, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT 'parent_customer_id' AS column_name, count(*) FILTER (WHERE parent_customer_id IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(parent_customer_id, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT 'is_active' AS column_name, count(*) FILTER (WHERE is_active IS NULL) AS null_count, count(*) FILTER (WHERE regexp_replace(is_active, '^\s+|\s+$', '', 'g') = '') AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT '_modified' AS column_name, count(*) FILTER (WHERE _modified IS NULL) AS null_count, 0 AS blank_count, count(*) AS total_rows FROM accounts_raw UNION ALL SELECT '_deleted' AS column_name, count(*) FILTER (WHERE _deleted IS NULL) AS null_count, 0 AS blank_count, count(*) AS total_rows FROM accounts_raw)
