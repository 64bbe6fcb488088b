WITH RECURSIVE p AS (SELECT product_id, successor_id,
                            coalesce(discontinued_on <= DATE '2025-07-01', false) AS disc FROM products),
walk(start_id, cur, hops, path) AS (
    SELECT product_id, product_id, 0, [product_id] FROM p
    UNION ALL
    SELECT w.start_id, x.successor_id, w.hops + 1, list_append(w.path, x.successor_id)
    FROM walk w JOIN p x ON x.product_id = w.cur
    WHERE x.disc AND x.successor_id IS NOT NULL AND NOT list_contains(w.path, x.successor_id))
SELECT w.start_id AS product_id, w.cur AS current_product_id, CAST(w.hops AS INTEGER) AS hops
FROM walk w JOIN p x ON x.product_id = w.cur WHERE NOT x.disc
