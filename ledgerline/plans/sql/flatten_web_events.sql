WITH e AS (SELECT user_id, event_timestamp, items, unnest(range(1, len(items) + 1)) AS position FROM web_events)
SELECT user_id, event_timestamp, position, items[position].coupon AS coupon, items[position].item_id AS item_id, items[position].item_name AS item_name,
       items[position].item_revenue_in_usd AS item_revenue_in_usd, items[position].price_in_usd AS price_in_usd, items[position].quantity AS quantity
FROM e
