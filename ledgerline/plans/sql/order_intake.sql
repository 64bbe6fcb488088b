WITH lines AS (
    SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) AS rn
                   FROM invoice_lines l) WHERE rn = 1),
rates AS (SELECT from_currency, to_currency, rate_type, rate_date, arg_max(rate, _modified) AS rate FROM exchange_rates GROUP BY ALL),
daily AS (SELECT from_currency, rate_date AS valid_from,
                 coalesce(CAST(lead(rate_date) OVER (PARTITION BY from_currency, to_currency ORDER BY rate_date) - INTERVAL 1 DAY AS DATE), DATE '2999-12-12') AS valid_to, rate
          FROM rates WHERE rate_type = 'DAILY' AND to_currency = 'USD'),
monthly AS (SELECT from_currency, rate_date, rate FROM rates WHERE rate_type = 'MONTHLY_AVG' AND to_currency = 'USD'),
h AS (SELECT h.*, CASE WHEN h.currency = 'USD' THEN 1 ELSE coalesce(d.rate, m.rate) END AS usd
      FROM invoice_headers h
      LEFT JOIN daily d ON d.from_currency = h.currency AND h.date_invoiced BETWEEN d.valid_from AND d.valid_to
      LEFT JOIN monthly m ON m.from_currency = h.currency AND m.rate_date = date_trunc('month', h.date_invoiced)
      WHERE NOT h._deleted AND h.date_invoiced >= DATE '2024-07-01'),
c AS (SELECT * FROM uom_conversions WHERE to_uom = 'EA'),
x AS (SELECT l.invoice_id, l.line_no, h.source_system, h.customer_id, h.date_invoiced, l.product_id,
             upper(regexp_replace(l.uom, '^\s+|\s+$', '', 'g')) AS uom, l.quantity, h.currency, l.line_amount, h.usd
      FROM lines l JOIN h USING (invoice_id) WHERE l.line_type = 'SALE')
SELECT x.invoice_id, x.line_no, x.source_system, x.customer_id, x.date_invoiced,
       year(x.date_invoiced + INTERVAL 6 MONTH) AS fiscal_year, x.product_id, x.uom, x.quantity,
       x.quantity * CAST(CASE WHEN x.uom = 'EA' THEN 1
            WHEN s.item_id IS NOT NULL THEN CASE WHEN s.factor IS NULL OR s.factor <= 0 THEN 1 ELSE s.factor END
            WHEN g.item_id IS NOT NULL THEN CASE WHEN g.factor IS NULL OR g.factor <= 0 THEN 1 ELSE g.factor END END AS DECIMAL(22,7)) AS quantity_ea,
       x.currency, x.line_amount, CAST(x.line_amount AS DOUBLE) * CAST(x.usd AS DOUBLE) AS amount_usd
FROM x LEFT JOIN c s ON s.item_id = x.product_id AND s.from_uom = x.uom
LEFT JOIN c g ON g.item_id = '0' AND g.from_uom = x.uom
