-- uses: metric_history, successful_runs
SELECT code, min(run_date) AS first_date, max(run_date) AS last_date, count(*) AS n_runs,
       arg_min(price, run_date) AS first_price, arg_max(price, run_date) AS last_price,
       max(run_date) = (SELECT max(run_date) FROM successful_runs) AS is_open
FROM (
    SELECT *, run_no - row_number() OVER (PARTITION BY code ORDER BY run_date) AS stretch
    FROM metric_history JOIN successful_runs USING (run_date)
    WHERE passes
)
GROUP BY code, stretch
