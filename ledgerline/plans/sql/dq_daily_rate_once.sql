WITH daily AS (
    SELECT from_currency, rate_date FROM exchange_rates WHERE rate_type = 'DAILY' AND to_currency = 'USD'
), days AS (
    SELECT CAST(unnest(generate_series((SELECT min(rate_date) FROM daily), (SELECT max(rate_date) FROM daily), INTERVAL 1 DAY)) AS DATE) AS rate_date
), due AS (
    SELECT from_currency, rate_date FROM days CROSS JOIN (SELECT DISTINCT from_currency FROM daily) WHERE isodow(rate_date) <= 5
), counted AS (
    SELECT from_currency, rate_date, count(d.rate_date) AS rate_count
    FROM due LEFT JOIN daily AS d USING (from_currency, rate_date) GROUP BY ALL
), invoiced AS (
    SELECT currency AS from_currency, date_invoiced AS rate_date, count(*) AS n FROM invoice_headers WHERE NOT _deleted GROUP BY ALL
)
SELECT from_currency, rate_date, rate_count, coalesce(n, 0) AS invoices
FROM counted LEFT JOIN invoiced USING (from_currency, rate_date)
WHERE rate_count <> 1
