SELECT CAST(isoyear(CAST(make_timestamp(event_timestamp) AS DATE)) AS INTEGER) AS week_year, CAST(weekofyear(CAST(make_timestamp(event_timestamp) AS DATE)) AS INTEGER) AS week, count(DISTINCT user_id) AS active_users FROM web_events GROUP BY 1, 2
