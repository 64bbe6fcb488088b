WITH lines AS (
    SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) AS rn
                   FROM invoice_lines l) WHERE rn = 1), live AS (
    SELECT l.*, h.source_system, h.customer_id, h.date_invoiced, h.ship_to_state, h.settlement_discount
    FROM lines l JOIN invoice_headers h USING (invoice_id) WHERE NOT h._deleted)
, inv AS (SELECT invoice_id, any_value(ship_to_state) AS st, any_value(settlement_discount) AS sd,
                 sum(CASE WHEN line_type = 'SALE' THEN line_amount ELSE 0 END) AS gross,
                 sum(CASE WHEN line_type = 'SALE' THEN coalesce(quantity * p.standard_cost, 0) ELSE 0 END) AS cost,
                 sum(CASE WHEN line_type = 'RETURN' THEN line_amount ELSE 0 END) AS ret
          FROM live LEFT JOIN products p USING (product_id) GROUP BY invoice_id)
SELECT coalesce(upper(regexp_replace(st, '^\s+|\s+$', '', 'g')), 'UNKNOWN') AS ship_to_state, sum(gross) AS gross_sales, sum(sd) AS settlement_discount,
       sum(gross) - sum(sd) AS net_sales, sum(cost) AS cost, sum(ret) AS "returns"
FROM inv GROUP BY 1
