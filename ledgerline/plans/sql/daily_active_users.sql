SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS day, count(DISTINCT user_id) AS active_users FROM web_events GROUP BY 1
