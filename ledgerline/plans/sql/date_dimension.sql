WITH span AS (SELECT date_trunc('year', min(date_invoiced)) AS a, date_trunc('year', max(date_invoiced)) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS b FROM invoice_headers),
days AS (SELECT unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS date FROM span),
named AS (SELECT date, year(date + INTERVAL 6 MONTH) AS fiscal_year, month(date + INTERVAL 6 MONTH) AS fiscal_month,
                 year(date) * 12 + month(date) - (2025 * 12 + 7) AS months_off FROM days)
SELECT date, strftime(date, '%Y%m%d')::INT AS day_id, last_day(date) AS month_end, isodow(date) AS weekday, fiscal_year,
       (fiscal_month + 2) // 3 AS fiscal_quarter, fiscal_month,
       CASE months_off WHEN -1 THEN 'Previous' WHEN 0 THEN 'Current' WHEN 1 THEN 'Next' END AS period_flag,
       CASE fiscal_year WHEN 2025 THEN 'Previous' WHEN 2026 THEN 'Current' WHEN 2027 THEN 'Next' END AS fiscal_year_flag
FROM named
