WITH x AS (SELECT CASE WHEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) <> '' THEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) END AS email, user_id, user_first_touch_timestamp AS t FROM shop_users)
SELECT email, arg_min(user_id, (t, user_id)) AS user_id, make_timestamp(min(t)) AS first_touch FROM x WHERE email IS NOT NULL GROUP BY 1
