WITH c AS (SELECT user_id, list_sort(list_distinct(flatten(list([x.item_id FOR x IN items])))) AS cart,
              bool_or(event_name = 'finalize') AS converted FROM web_events GROUP BY 1),
ab AS (SELECT u.user_id, CASE WHEN lower(regexp_replace(u.email, '^\s+|\s+$', '', 'g')) <> '' THEN lower(regexp_replace(u.email, '^\s+|\s+$', '', 'g')) END AS email, c.cart FROM shop_users u JOIN c USING (user_id)
       WHERE len([x FOR x IN c.cart IF x IS NOT NULL]) > 0 AND NOT c.converted), e AS (SELECT unnest(cart) AS item_id FROM ab)
SELECT p.item_id, p.name, count(e.item_id) AS abandoned_count FROM shop_products p LEFT JOIN e USING (item_id) GROUP BY 1, 2
