WITH d AS (SELECT from_currency, to_currency, rate_date, arg_max(rate, _modified) AS rate FROM exchange_rates WHERE rate_type = 'DAILY' GROUP BY ALL),
span AS (SELECT from_currency, to_currency, min(rate_date) AS f, max(rate_date) AS l FROM d GROUP BY ALL),
cal AS (SELECT from_currency, to_currency, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS rate_date FROM span),
x AS (SELECT c.from_currency, c.to_currency, c.rate_date, d.rate FROM cal c LEFT JOIN d USING (from_currency, to_currency, rate_date) WHERE isodow(c.rate_date) <= 5)
SELECT from_currency, to_currency, rate_date,
       coalesce(rate, first_value(rate IGNORE NULLS) OVER (PARTITION BY from_currency, to_currency ORDER BY rate_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
                last_value(rate IGNORE NULLS) OVER (PARTITION BY from_currency, to_currency ORDER BY rate_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS rate,
       rate IS NULL AS filled
FROM x
