-- uses: scheduled_runs as runs, run_metrics
SELECT run_date, count(code) AS n_codes, count(*) FILTER (complete) AS n_complete,
       count(*) FILTER (complete AND per_ok) AS after_per,
       count(*) FILTER (complete AND per_ok AND pbr_ok) AS after_pbr,
       count(*) FILTER (complete AND per_ok AND pbr_ok AND roe_ok) AS after_roe,
       count(*) FILTER (complete AND per_ok AND pbr_ok AND roe_ok AND sales_growth_ok)
           AS after_sales_growth,
       count(*) FILTER (passes) AS after_op_growth
FROM runs LEFT JOIN (
    SELECT *, list_count([per, pbr, roe, sales_growth, op_growth]) = 5 AS complete FROM run_metrics
) USING (run_date)
GROUP BY run_date
