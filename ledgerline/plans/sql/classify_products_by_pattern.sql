WITH x AS (SELECT product_id, lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) AS n FROM products)
SELECT product_id, CASE WHEN product_id = 'P100000' THEN 'CORE'
  WHEN contains(n, 'implant') OR contains(n, 'screw') THEN 'IMPLANT'
  WHEN contains(n, 'glove') OR contains(n, 'gown') OR contains(n, 'drape') THEN 'PROTECTIVE'
  WHEN contains(n, 'kit') THEN 'KIT'
  WHEN starts_with(n, 'premium') OR starts_with(n, 'ultra') THEN 'PREMIUM' ELSE 'GENERAL' END AS category FROM x
