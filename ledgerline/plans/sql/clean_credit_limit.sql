WITH x AS (SELECT source_system, customer_id, credit_limit AS t, replace(regexp_replace(credit_limit, '^\s+|\s+$', '', 'g'), ',', '') AS c FROM accounts_raw)
SELECT source_system, customer_id, t AS credit_limit_text,
       CASE WHEN regexp_full_match(c, '-?(\d+(\.\d*)?|\.\d+)') THEN greatest(TRY_CAST(c AS DECIMAL(22,7)), 0) END AS credit_limit
FROM x
