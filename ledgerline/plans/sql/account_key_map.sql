WITH nk AS (SELECT DISTINCT lower(source_system) AS source, source_system || '||' || regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS nk FROM accounts_raw),
h AS (SELECT source, nk, sha256(nk) AS hash FROM nk),
n AS (SELECT hash, row_number() OVER (PARTITION BY source ORDER BY hash) AS id, source, nk FROM h)
SELECT hash, id, source, source || '-' || CAST(id AS VARCHAR) AS key, nk FROM n
UNION ALL SELECT '0', 0, 'default', '0', '0'
