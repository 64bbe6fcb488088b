SELECT stock_id, item_id, warehouse, lot_number, expiry_date, expiry_date - shelf_life_days AS made_on, quantity,
       coalesce(on_hold, false) AS on_hold, expiry_date < DATE '2025-07-01' AS expired
FROM inventory_lots LEFT JOIN products ON product_id = item_id
WHERE snapshot_date = (SELECT max(snapshot_date) FROM inventory_lots) AND expiry_date <= DATE '2026-01-01' AND quantity > 0
