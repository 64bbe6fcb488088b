WITH d AS (SELECT from_currency, rate_date, rate, rate_type FROM exchange_rates WHERE to_currency = 'USD'
      QUALIFY row_number() OVER (PARTITION BY from_currency, rate_type, rate_date ORDER BY _modified DESC) = 1),
day AS (SELECT from_currency, rate_date AS since, coalesce(lead(rate_date) OVER (PARTITION BY from_currency ORDER BY rate_date), DATE '2999-12-13') AS until, rate FROM d WHERE rate_type = 'DAILY'),
n AS (SELECT DISTINCT *, DATE '2025-07-01' AS today FROM sales_order_lines WHERE _modified < TIMESTAMPTZ '2025-07-01 00:00:00+00'
      QUALIFY _modified = max(_modified) OVER (PARTITION BY order_line_id)),
g AS (SELECT * FROM n WHERE NOT _deleted AND coalesce(upper(line_status), '') NOT IN ('CLOSED', 'CANCELLED')
      AND booked = 'Y' AND customer_class = 'External' AND quantity_backordered > 0 AND request_date < today)
SELECT order_line_id, order_number, source_system, customer_id, product_id, request_date, today - request_date AS days_late, quantity_backordered AS quantity,
       quantity_backordered::double * unit_price::double * CASE WHEN g.currency = 'USD' THEN 1 ELSE coalesce(day.rate, m.rate) END AS value_usd,
       CASE WHEN order_hold IS NOT NULL THEN 'ORDER' WHEN line_hold IS NOT NULL THEN 'LINE' ELSE 'NONE' END AS hold, coalesce(order_hold, line_hold) AS hold_reason
FROM g LEFT JOIN day ON day.from_currency = g.currency AND g.today >= day.since AND g.today < day.until
LEFT JOIN d m ON m.rate_type = 'MONTHLY_AVG' AND m.from_currency = g.currency AND m.rate_date = date_trunc('month', g.today)
