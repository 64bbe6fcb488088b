WITH d AS (SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS day, count(DISTINCT user_id) AS n FROM web_events GROUP BY 1)
SELECT ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][isodow(day)] AS weekday, avg(n) AS avg_users FROM d GROUP BY 1
