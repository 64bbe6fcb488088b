WITH lines AS (
    SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) AS rn
                   FROM invoice_lines l) WHERE rn = 1)
, x AS (SELECT invoice_id, line_no, product_id, upper(regexp_replace(uom, '^\s+|\s+$', '', 'g')) AS uom, quantity FROM lines),
c AS (SELECT * FROM uom_conversions WHERE to_uom = 'EA')
SELECT x.invoice_id, x.line_no, x.product_id, x.uom, x.quantity,
       CAST(CASE WHEN x.uom = 'EA' THEN 1
            WHEN s.item_id IS NOT NULL THEN CASE WHEN s.factor IS NULL OR s.factor <= 0 THEN 1 ELSE s.factor END
            WHEN g.item_id IS NOT NULL THEN CASE WHEN g.factor IS NULL OR g.factor <= 0 THEN 1 ELSE g.factor END END AS DECIMAL(22,7)) AS factor,
       x.quantity * CAST(CASE WHEN x.uom = 'EA' THEN 1
            WHEN s.item_id IS NOT NULL THEN CASE WHEN s.factor IS NULL OR s.factor <= 0 THEN 1 ELSE s.factor END
            WHEN g.item_id IS NOT NULL THEN CASE WHEN g.factor IS NULL OR g.factor <= 0 THEN 1 ELSE g.factor END END AS DECIMAL(22,7)) AS quantity_ea
FROM x LEFT JOIN c s ON s.item_id = x.product_id AND s.from_uom = x.uom
LEFT JOIN c g ON g.item_id = '0' AND g.from_uom = x.uom
