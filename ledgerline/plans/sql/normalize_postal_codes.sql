WITH x AS (SELECT source_system, customer_id, postal_code AS t, regexp_replace(postal_code, '^\s+|\s+$', '', 'g') AS p FROM accounts_raw),
y AS (SELECT *, CASE WHEN regexp_full_match(p, '\d{5}-\d{4}') THEN substr(p, 1, 5)
                     WHEN regexp_full_match(p, '\d{1,5}') THEN lpad(p, 5, '0') END AS code FROM x)
SELECT source_system, customer_id, t AS postal_text, code AS postal_code, substr(code, 1, 3) AS zip3 FROM y
