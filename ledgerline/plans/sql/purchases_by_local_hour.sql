WITH bought AS (SELECT DISTINCT * FROM web_events WHERE event_name = 'finalize' AND geo.state IS NOT NULL),
placed AS (SELECT user_id, ecommerce, make_timestamptz(event_timestamp) AT TIME ZONE CASE
               WHEN geo.state IN ('AL', 'IL', 'MN', 'TX', 'WI') THEN 'America/Chicago' WHEN geo.state = 'CO' THEN 'America/Denver'
               WHEN geo.state = 'AZ' THEN 'America/Phoenix' WHEN geo.state IN ('CA', 'WA') THEN 'America/Los_Angeles'
               WHEN geo.state = 'AK' THEN 'America/Anchorage' ELSE 'America/New_York' END AS local_time FROM bought)
SELECT isodow(local_time) AS weekday, hour(local_time) AS hour, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       sum(coalesce(ecommerce.purchase_revenue_in_usd, 0)) AS revenue
FROM placed GROUP BY ALL
