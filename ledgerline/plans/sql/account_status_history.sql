WITH d AS (
    SELECT trim(source_system) AS source_system, regexp_replace(trim(customer_id), '\.0$', '') AS customer_id, _modified,
           min(CASE WHEN _deleted THEN 1 WHEN lower(trim(is_active)) IN ('y', '1') THEN 2 WHEN lower(trim(is_active)) IN ('n', '0') THEN 3 ELSE 4 END) AS s
    FROM accounts_raw GROUP BY 1, 2, 3),
c AS (SELECT *, s IS DISTINCT FROM lag(s) OVER (PARTITION BY source_system, customer_id ORDER BY _modified) AS changed FROM d)
SELECT source_system, customer_id, _modified AS valid_from, lead(_modified) OVER w AS valid_to,
       ['deleted', 'active', 'inactive', 'unknown'][s] AS status,
       date_diff('day', _modified::date, (lead(_modified) OVER w)::date) AS days
FROM c WHERE changed WINDOW w AS (PARTITION BY source_system, customer_id ORDER BY _modified)
