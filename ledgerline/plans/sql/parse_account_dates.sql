WITH x AS (SELECT source_system, customer_id, created_on AS t, regexp_replace(created_on, '^\s+|\s+$', '', 'g') AS c FROM accounts_raw),
y AS (SELECT *, coalesce(
        CASE WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(c, '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(c, '%Y-%m-%d %H:%M:%S') AS DATE) END,
        CASE WHEN regexp_full_match(c, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(c, '%m/%d/%Y') AS DATE) END,
        CASE WHEN regexp_full_match(c, '\d{8}') THEN CAST(try_strptime(c, '%Y%m%d') AS DATE) END,
        CASE WHEN regexp_full_match(c, '\d{2}-[A-Za-z]{3}-\d{4}') THEN CAST(try_strptime(upper(c), '%d-%b-%Y') AS DATE) END) AS d FROM x)
SELECT source_system, customer_id, t AS created_on_text, CASE WHEN d >= DATE '1900-01-01' THEN d END AS created_on FROM y
