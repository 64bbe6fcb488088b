WITH rates AS (SELECT from_currency, to_currency, rate_type, rate_date, arg_max(rate, _modified) AS rate FROM exchange_rates GROUP BY ALL),
daily AS (SELECT from_currency, rate_date AS valid_from,
                 coalesce(CAST(lead(rate_date) OVER (PARTITION BY from_currency, to_currency ORDER BY rate_date) - INTERVAL 1 DAY AS DATE), DATE '2999-12-12') AS valid_to, rate
          FROM rates WHERE rate_type = 'DAILY' AND to_currency = 'USD'),
monthly AS (SELECT from_currency, rate_date, rate FROM rates WHERE rate_type = 'MONTHLY_AVG' AND to_currency = 'USD')
, r AS (SELECT h.invoice_id, h.currency, h.date_invoiced, h.total_amount,
               CAST(CASE WHEN h.currency = 'USD' THEN 1 ELSE coalesce(d.rate, m.rate) END AS DECIMAL(22,7)) AS rate
        FROM invoice_headers h
        LEFT JOIN daily d ON d.from_currency = h.currency AND h.date_invoiced BETWEEN d.valid_from AND d.valid_to
        LEFT JOIN monthly m ON m.from_currency = h.currency AND m.rate_date = date_trunc('month', h.date_invoiced))
SELECT invoice_id, currency, date_invoiced, rate, CAST(total_amount AS DOUBLE) * CAST(rate AS DOUBLE) AS total_usd FROM r
