WITH acc AS (SELECT source_system, regexp_replace(CASE WHEN lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(customer_id, '^\s+|\s+$', '', 'g') END, '\.0$', '') AS customer_id,
                    CASE WHEN lower(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(customer_name, '^\s+|\s+$', '', 'g') END AS customer_name, CASE WHEN lower(regexp_replace(customer_type, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(customer_type, '^\s+|\s+$', '', 'g') END AS customer_type, CASE WHEN lower(regexp_replace(is_active, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(is_active, '^\s+|\s+$', '', 'g') END AS is_active, CASE WHEN lower(regexp_replace(created_on, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(created_on, '^\s+|\s+$', '', 'g') END AS created_on, CASE WHEN lower(regexp_replace(credit_limit, '^\s+|\s+$', '', 'g')) IN ('', 'null', '-', 'n/a', 'not provided', 'not avail') THEN NULL ELSE regexp_replace(credit_limit, '^\s+|\s+$', '', 'g') END AS credit_limit, _modified, _deleted FROM accounts_raw),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_system, customer_id ORDER BY _modified DESC) AS rn FROM acc) WHERE rn = 1),
p AS (SELECT *, coalesce(
        CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(created_on, '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match(created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(created_on, '%Y-%m-%d %H:%M:%S') AS DATE) END,
        CASE WHEN regexp_full_match(created_on, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(created_on, '%m/%d/%Y') AS DATE) END,
        CASE WHEN regexp_full_match(created_on, '\d{8}') THEN CAST(try_strptime(created_on, '%Y%m%d') AS DATE) END,
        CASE WHEN regexp_full_match(created_on, '\d{2}-[A-Za-z]{3}-\d{4}') THEN CAST(try_strptime(upper(created_on), '%d-%b-%Y') AS DATE) END) AS d,
        replace(credit_limit, ',', '') AS c FROM b)
SELECT CASE WHEN source_system IS NULL OR customer_id IS NULL THEN '0' ELSE sha256(source_system || '||' || customer_id) END AS _id,
       source_system AS _source, customer_id AS account_id, customer_name AS name, lower(customer_type) AS customer_type,
       CASE WHEN lower(is_active) IN ('y', '1') THEN true WHEN lower(is_active) IN ('n', '0') THEN false END AS is_active,
       CASE WHEN d >= DATE '1900-01-01' THEN d END AS created_on,
       CASE WHEN regexp_full_match(c, '-?(\d+(\.\d*)?|\.\d+)') THEN greatest(TRY_CAST(c AS DECIMAL(22,7)), 0) END AS credit_limit,
       _deleted
FROM p
UNION ALL
SELECT '0', 'DEFAULT', 'unknown', 'unknown', 'unknown', NULL, DATE '1900-01-01', NULL, false
