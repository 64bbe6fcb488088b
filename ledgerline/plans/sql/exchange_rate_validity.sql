WITH rates AS (SELECT from_currency, to_currency, rate_type, rate_date, arg_max(rate, _modified) AS rate FROM exchange_rates GROUP BY ALL)
SELECT from_currency, to_currency, rate_type, rate_date AS valid_from,
       CASE WHEN rate_type = 'MONTHLY_AVG' THEN last_day(rate_date)
            ELSE coalesce(CAST(lead(rate_date) OVER (PARTITION BY from_currency, to_currency, rate_type ORDER BY rate_date) - INTERVAL 1 DAY AS DATE), DATE '2999-12-12') END AS valid_to,
       rate
FROM rates
