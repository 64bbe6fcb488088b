WITH users AS (
    SELECT user_id, CAST(date_trunc('month', make_timestamp(user_first_touch_timestamp)) AS DATE) AS cohort FROM shop_users
), active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(event_timestamp)) AS DATE) AS month FROM web_events
)
SELECT cohort, datediff('month', cohort, month) AS months_since,
       (SELECT count(*) FROM users AS u WHERE u.cohort = users.cohort) AS cohort_size,
       count(*) AS active_users,
       count(*) / (SELECT count(*) FROM users AS u WHERE u.cohort = users.cohort) AS retention
FROM active JOIN users USING (user_id)
WHERE month >= cohort
GROUP BY cohort, month
