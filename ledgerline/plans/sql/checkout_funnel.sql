WITH e AS (SELECT DISTINCT user_id, event_name, event_timestamp AS ts, traffic_source FROM web_events),
s1 AS (SELECT user_id, min(ts) AS ts, arg_min(traffic_source, (ts, traffic_source)) AS src FROM e WHERE event_name = 'main' GROUP BY user_id),
s2 AS (SELECT user_id, src, min(e.ts) AS ts FROM s1 JOIN e USING (user_id) WHERE event_name = 'product' AND e.ts >= s1.ts GROUP BY ALL),
s3 AS (SELECT user_id, src, min(e.ts) AS ts FROM s2 JOIN e USING (user_id) WHERE event_name = 'add_item' AND e.ts >= s2.ts GROUP BY ALL),
s4 AS (SELECT user_id, src, min(e.ts) AS ts FROM s3 JOIN e USING (user_id) WHERE event_name = 'cart' AND e.ts >= s3.ts GROUP BY ALL),
s5 AS (SELECT user_id, src, min(e.ts) AS ts FROM s4 JOIN e USING (user_id) WHERE event_name = 'checkout' AND e.ts >= s4.ts GROUP BY ALL),
s6 AS (SELECT user_id, src, min(e.ts) AS ts FROM s5 JOIN e USING (user_id) WHERE event_name = 'finalize' AND e.ts >= s5.ts GROUP BY ALL),
reached AS (SELECT src, 1 AS step FROM s1 UNION ALL SELECT src, 2 FROM s2 UNION ALL SELECT src, 3 FROM s3
            UNION ALL SELECT src, 4 FROM s4 UNION ALL SELECT src, 5 FROM s5 UNION ALL SELECT src, 6 FROM s6),
steps AS (SELECT src, i AS step, ['main', 'product', 'add_item', 'cart', 'checkout', 'finalize'][i] AS event_name
          FROM (SELECT DISTINCT src FROM s1), range(1, 7) r(i)),
counts AS (SELECT s.src, s.step, s.event_name, count(r.step) AS users FROM steps s
           LEFT JOIN reached r ON r.src IS NOT DISTINCT FROM s.src AND r.step = s.step GROUP BY ALL)
SELECT src AS traffic_source, step, event_name, users,
       CASE WHEN step = 1 THEN 1 ELSE users / nullif(lag(users) OVER (PARTITION BY src ORDER BY step), 0) END AS step_rate
FROM counts
