WITH x AS (SELECT *, lower(regexp_replace(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS low FROM products)
SELECT product_id,
       array_to_string(list_transform(regexp_extract_all(low, '(\p{L}+|[^\p{L}]+)'),
           lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || w[2:] ELSE w END), '') AS product_name,
       product_line, base_uom, is_pair, standard_cost, list_price, discontinued_on,
       coalesce(discontinued_on <= DATE '2025-07-01', false) AS is_discontinued
FROM x
UNION ALL
SELECT '0', 'unknown', 'unknown', 'unknown', NULL, NULL, NULL, DATE '1900-01-01', false
