WITH p AS (SELECT DISTINCT * FROM web_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL)
SELECT traffic_source, round(sum(ecommerce.purchase_revenue_in_usd), 2) AS total_rev, round(avg(ecommerce.purchase_revenue_in_usd), 2) AS avg_rev
FROM p GROUP BY 1 ORDER BY total_rev DESC, traffic_source LIMIT 3
