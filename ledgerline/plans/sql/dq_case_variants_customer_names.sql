WITH n AS (SELECT DISTINCT regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS n FROM accounts_raw WHERE customer_name IS NOT NULL AND regexp_replace(customer_name, '^\s+|\s+$', '', 'g') <> '')
SELECT lower(n) AS name_lower, list_sort(list(n)) AS variants, CAST(count(*) AS INTEGER) AS variant_count FROM n GROUP BY 1 HAVING count(*) >= 2
