WITH i AS (SELECT user_id, string_split(unnest(items).item_name, ' ') AS w FROM web_events WHERE event_name = 'finalize'),
m AS (SELECT user_id, list_sort(list_distinct(list(w[2]))) AS sizes, list_sort(list_distinct(list(w[1]))) AS qualities
      FROM i WHERE len(w) = 3 AND w[3] = 'Mattress' GROUP BY 1)
SELECT m.user_id, CASE WHEN lower(regexp_replace(u.email, '^\s+|\s+$', '', 'g')) <> '' THEN lower(regexp_replace(u.email, '^\s+|\s+$', '', 'g')) END AS email, sizes, qualities FROM m LEFT JOIN shop_users u USING (user_id)
