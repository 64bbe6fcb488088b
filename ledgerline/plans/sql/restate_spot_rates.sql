WITH rates AS (SELECT from_currency, rate_type, rate_date, arg_max(rate, _modified) AS rate FROM exchange_rates
               WHERE to_currency = 'USD' GROUP BY ALL),
valid AS (
    SELECT h.invoice_id, h.exchange_spot_rate, CAST(CASE WHEN h.currency = 'USD' THEN 1 ELSE coalesce(d.rate, m.rate) END AS DECIMAL(22,7)) AS usd
    FROM invoice_headers h
    ASOF LEFT JOIN (SELECT * FROM rates WHERE rate_type = 'DAILY') d ON d.from_currency = h.currency AND h.date_invoiced >= d.rate_date
    LEFT JOIN rates m ON m.rate_type = 'MONTHLY_AVG' AND m.from_currency = h.currency AND m.rate_date = date_trunc('month', h.date_invoiced))
SELECT invoice_id, coalesce(exchange_spot_rate, usd) AS exchange_spot_rate, exchange_spot_rate IS NULL AND usd IS NOT NULL AS restated FROM valid
