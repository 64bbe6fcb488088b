-- Month x source x customer x product units, returns and USD amounts, 2024-07 .. 2025-06.
WITH lines AS (
    SELECT * FROM (
        SELECT l.*, row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY _modified DESC) AS rn
        FROM invoice_lines l) WHERE rn = 1
), rates AS (
    SELECT from_currency, to_currency, rate_type, rate_date, arg_max(rate, _modified) AS rate
    FROM exchange_rates GROUP BY ALL
), daily AS (
    SELECT from_currency, rate_date AS valid_from,
           coalesce(CAST(lead(rate_date) OVER (PARTITION BY from_currency, to_currency ORDER BY rate_date)
                         - INTERVAL 1 DAY AS DATE), DATE '2999-12-12') AS valid_to,
           rate
    FROM rates WHERE rate_type = 'DAILY' AND to_currency = 'USD'
), monthly AS (
    SELECT from_currency, rate_date, rate FROM rates WHERE rate_type = 'MONTHLY_AVG' AND to_currency = 'USD'
), h AS (
    SELECT h.invoice_id, h.source_system, h.customer_id, h.date_invoiced,
           CASE WHEN h.currency = 'USD' THEN 1.0 ELSE CAST(coalesce(d.rate, m.rate) AS DOUBLE) END AS usd
    FROM invoice_headers h
    LEFT JOIN daily d ON d.from_currency = h.currency AND h.date_invoiced BETWEEN d.valid_from AND d.valid_to
    LEFT JOIN monthly m ON m.from_currency = h.currency AND m.rate_date = date_trunc('month', h.date_invoiced)
    WHERE NOT h._deleted AND h.date_invoiced >= DATE '2024-07-01' AND h.date_invoiced < DATE '2025-07-01'
)
SELECT CAST(date_trunc('month', h.date_invoiced) AS DATE) AS month, h.source_system, h.customer_id, l.product_id,
       SUM(CASE WHEN l.line_type = 'SALE' THEN coalesce(l.quantity, 0) * CASE WHEN p.is_pair THEN 2 ELSE 1 END ELSE 0 END) AS units,
       -SUM(CASE WHEN l.line_type = 'RETURN' THEN coalesce(l.quantity, 0) * CASE WHEN p.is_pair THEN 2 ELSE 1 END ELSE 0 END) AS return_units,
       SUM(CASE WHEN l.line_type = 'SALE' THEN coalesce(CAST(l.line_amount AS DOUBLE) * h.usd, 0) ELSE 0 END) AS gross_usd,
       SUM(CASE WHEN l.line_type = 'RETURN' THEN coalesce(CAST(l.line_amount AS DOUBLE) * h.usd, 0) ELSE 0 END) AS returns_usd,
       SUM(CASE WHEN l.line_type <> 'DISCOUNT' THEN coalesce(CAST(l.line_amount AS DOUBLE) * h.usd, 0) ELSE 0 END) AS net_usd
FROM lines l
JOIN h USING (invoice_id)
LEFT JOIN products p USING (product_id)
GROUP BY ALL
