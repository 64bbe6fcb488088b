WITH RECURSIVE p AS (SELECT *, coalesce(discontinued_on <= DATE '2025-07-01', false) AS gone FROM products),
chain AS (SELECT product_id AS item_id, product_id, successor_id, gone, [product_id] AS seen FROM p
          UNION ALL SELECT c.item_id, p.product_id, p.successor_id, p.gone, list_append(c.seen, p.product_id)
          FROM chain c JOIN p ON p.product_id = c.successor_id WHERE c.gone AND NOT list_contains(c.seen, p.product_id))
SELECT c.product_id, warehouse, CASE WHEN expiry_date IS NULL THEN DATE '2027-01-01' WHEN expiry_date > DATE '2027-01-01' THEN DATE '2027-07-06' ELSE expiry_date END AS usable_until,
       sum(quantity) AS quantity
FROM inventory_lots l JOIN chain c ON c.item_id = l.item_id AND NOT c.gone
WHERE snapshot_date = (SELECT max(snapshot_date) FROM inventory_lots) AND quantity > 0 AND NOT coalesce(on_hold, false)
  AND (expiry_date IS NULL OR expiry_date >= DATE '2025-07-01') GROUP BY 1, 2, 3
