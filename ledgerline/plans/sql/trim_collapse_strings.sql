SELECT regexp_replace(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS product_id, regexp_replace(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS product_name, regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS description, regexp_replace(regexp_replace(product_line, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS product_line, regexp_replace(regexp_replace(successor_id, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS successor_id FROM products
