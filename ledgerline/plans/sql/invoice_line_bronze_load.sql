WITH d AS (SELECT DISTINCT * FROM invoice_lines),
c AS (SELECT invoice_id, line_no, regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS product_id, regexp_replace(line_type, '^\s+|\s+$', '', 'g') AS line_type, regexp_replace(return_reason, '^\s+|\s+$', '', 'g') AS return_reason, regexp_replace(warehouse, '^\s+|\s+$', '', 'g') AS warehouse, quantity, upper(regexp_replace(uom, '^\s+|\s+$', '', 'g')) AS uom,
             unit_price, line_amount, _modified FROM d)
SELECT invoice_id, line_no, product_id, line_type, quantity, uom, unit_price, line_amount, return_reason, warehouse, _modified
FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) AS rn FROM c) WHERE rn = 1
