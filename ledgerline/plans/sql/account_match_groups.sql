WITH RECURSIVE newest AS (
    SELECT * REPLACE (regexp_replace(trim(customer_id), '\.0$', '') AS customer_id) FROM accounts_raw
    QUALIFY row_number() OVER (PARTITION BY source_system, regexp_replace(trim(customer_id), '\.0$', '') ORDER BY _modified DESC) = 1),
accounts AS (
    SELECT source_system, customer_id, source_system || '||' || customer_id AS node,
           list_transform([customer_name, city, state], lambda t: lower(regexp_replace(regexp_replace(t, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS place,
           regexp_replace(regexp_replace(phone, '[xX].*$', '', 's'), '[^0-9]', '', 'g') AS digits
    FROM newest WHERE NOT _deleted),
keys AS (
    SELECT node, array_to_string(place, chr(1)) AS k FROM accounts
    WHERE len(list_filter(place, lambda t: t IS NOT NULL AND t NOT IN ('', 'null', '-', 'n/a', 'not provided', 'not avail'))) = 3
    UNION ALL SELECT node, right(digits, 10) FROM accounts WHERE len(digits) >= 10),
links AS (
    SELECT node AS a, min(node) OVER (PARTITION BY k) AS b FROM keys),
both_ways AS (SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b),
reached AS (
    SELECT node, node AS other FROM accounts
    UNION SELECT r.node, w.b FROM reached r JOIN both_ways w ON w.a = r.other),
groups AS (SELECT node, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY node)
SELECT source_system, customer_id, group_id, group_size FROM accounts JOIN groups USING (node)
