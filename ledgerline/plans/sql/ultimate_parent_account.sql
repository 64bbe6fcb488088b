WITH RECURSIVE acc AS (SELECT source_system, regexp_replace(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '\.0$', '') AS customer_id, regexp_replace(parent_customer_id, '^\s+|\s+$', '', 'g') AS parent, _modified,
                     regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS n FROM accounts_raw),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_system, customer_id ORDER BY _modified DESC, n DESC) AS rn FROM acc) WHERE rn = 1),
nodes AS (SELECT b.source_system, b.customer_id,
                 CASE WHEN EXISTS (SELECT 1 FROM b p WHERE p.source_system = b.source_system AND p.customer_id = b.parent)
                      THEN b.parent END AS next FROM b),
walk(source_system, start_id, cur, depth, path) AS (
    SELECT source_system, customer_id, customer_id, 0, [customer_id] FROM nodes
    UNION ALL
    SELECT w.source_system, w.start_id, n.next, w.depth + 1, list_append(w.path, n.next)
    FROM walk w JOIN nodes n ON n.source_system = w.source_system AND n.customer_id = w.cur
    WHERE n.next IS NOT NULL AND NOT list_contains(w.path, n.next)),
ends AS (SELECT w.source_system, w.start_id, w.cur, w.depth FROM walk w JOIN nodes n
         ON n.source_system = w.source_system AND n.customer_id = w.cur WHERE n.next IS NULL)
SELECT n.source_system, n.customer_id, e.cur AS ultimate_parent_id, CAST(e.depth AS INTEGER) AS depth
FROM nodes n LEFT JOIN ends e ON e.source_system = n.source_system AND e.start_id = n.customer_id
