WITH d AS (SELECT from_currency, rate_date, rate, rate_type FROM exchange_rates WHERE to_currency = 'USD'
      QUALIFY row_number() OVER (PARTITION BY from_currency, rate_type, rate_date ORDER BY _modified DESC) = 1),
day AS (SELECT from_currency, rate_date AS since, coalesce(lead(rate_date) OVER (PARTITION BY from_currency ORDER BY rate_date), DATE '2999-12-13') AS until, rate FROM d WHERE rate_type = 'DAILY'),
g AS (SELECT * REPLACE (coalesce(nullif(trim(currency), ''), 'USD') AS currency),
             CASE WHEN debit <= 1e9 THEN debit ELSE 0 END - CASE WHEN credit <= 1e9 THEN credit ELSE 0 END AS own FROM gl_transactions)
SELECT account, period, currency, sum(own) AS balance, sum(own::double * CASE WHEN g.currency = 'USD' THEN 1 ELSE coalesce(day.rate, m.rate) END) AS balance_usd
FROM g LEFT JOIN day ON day.from_currency = g.currency AND g.posted_date >= day.since AND g.posted_date < day.until
LEFT JOIN d m ON m.rate_type = 'MONTHLY_AVG' AND m.from_currency = g.currency AND m.rate_date = date_trunc('month', g.posted_date)
GROUP BY 1, 2, 3
