SELECT snapshot_date, warehouse, item_id, sum(coalesce(quantity, 0)) AS quantity,
       sum(coalesce(quantity, 0))::double * any_value(standard_cost)::double AS value_usd
FROM inventory_lots LEFT JOIN products ON product_id = item_id GROUP BY 1, 2, 3
