-- uses: metric_verdicts, forward_returns
SELECT run_date, metric, (1 + 5 * i // n)::INT AS quintile, count(*) AS n_codes,
       min(x) AS low_value, max(x) AS high_value, avg(gross_return) AS mean_return
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, metric ORDER BY x, code) - 1 AS i,
           count(*) OVER (PARTITION BY run_date, metric) AS n
    FROM metric_verdicts JOIN forward_returns USING (run_date, code)
    WHERE isfinite(x) AND (x > 0 OR metric NOT IN ('per', 'pbr'))
)
GROUP BY ALL
