WITH v0 AS (SELECT DISTINCT * FROM accounts_raw),
v AS (SELECT source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id, customer_name, _deleted, _modified,
             CAST(_modified AS DATE) AS valid_from FROM v0),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_system, customer_id, valid_from
                                                  ORDER BY _modified DESC) AS rn FROM v) WHERE rn = 1)
SELECT source_system, customer_id, valid_from,
       coalesce(CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE), DATE '2999-12-12') AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, customer_name, _deleted
FROM p WINDOW w AS (PARTITION BY source_system, customer_id ORDER BY valid_from)
