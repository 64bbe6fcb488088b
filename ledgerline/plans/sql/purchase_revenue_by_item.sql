WITH f AS (SELECT DISTINCT * FROM web_events WHERE event_name = 'finalize'), i AS (SELECT unnest(items) AS i FROM f)
SELECT i.item_id, any_value(p.name) AS name, sum(i.quantity) AS units, round(sum(i.item_revenue_in_usd), 2) AS revenue,
       coalesce(sum(i.quantity) FILTER (WHERE i.coupon IS NOT NULL), 0) AS coupon_units
FROM i LEFT JOIN shop_products p ON p.item_id = i.item_id GROUP BY 1
