WITH lines AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) = 1),
sold AS (SELECT source_system, customer_id, product_id, upper(trim(uom)) AS uom, quantity FROM lines JOIN invoice_headers h USING (invoice_id)
         WHERE NOT h._deleted AND customer_id IS NOT NULL AND line_type IN ('SALE', 'RETURN')
           AND date_invoiced BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
factors AS (SELECT item_id, from_uom, CASE WHEN factor > 0 THEN factor ELSE 1 END::DOUBLE AS f FROM uom_conversions WHERE to_uom = 'EA')
SELECT source_system, customer_id, product_id,
       coalesce(sum(quantity::DOUBLE * CASE WHEN uom = 'EA' THEN 1 ELSE coalesce(own.f, every.f) END / coalesce(own_case.f, every_case.f)), 0) / 6 AS allocated_cases
FROM sold
LEFT JOIN factors own ON own.item_id = product_id AND own.from_uom = uom
LEFT JOIN factors every ON every.item_id = '0' AND every.from_uom = uom
LEFT JOIN factors own_case ON own_case.item_id = product_id AND own_case.from_uom = 'CS'
LEFT JOIN factors every_case ON every_case.item_id = '0' AND every_case.from_uom = 'CS'
GROUP BY ALL
