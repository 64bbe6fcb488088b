WITH r AS (SELECT DISTINCT * FROM production_runs QUALIFY _modified = max(_modified) OVER (PARTITION BY run_id)),
k AS (SELECT upper(trim(plant)) AS plant, date_trunc('month', run_date)::date AS month, count(*) AS runs,
             sum(good_units) FILTER (total_units > 0) / sum(total_units) FILTER (good_units IS NOT NULL AND total_units > 0) AS first_pass_yield,
             sum(run_minutes) FILTER (planned_minutes > 0) / sum(planned_minutes) FILTER (run_minutes IS NOT NULL AND planned_minutes > 0) AS availability,
             sum(total_units) FILTER (target_units > 0) / sum(target_units) FILTER (total_units IS NOT NULL AND target_units > 0) AS attainment
      FROM r WHERE NOT _deleted GROUP BY 1, 2)
SELECT *, first_pass_yield * availability * attainment AS effectiveness FROM k
