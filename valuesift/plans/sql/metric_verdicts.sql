-- One row per scheduled run date, code and metric.
-- uses: scheduled_runs as runs, run_metrics
SELECT run_date, code, unnest([1, 2, 3, 4, 5]) AS metric_no,
       unnest(['per', 'pbr', 'roe', 'sales_growth', 'op_growth']) AS metric,
       unnest([per, pbr, roe, sales_growth, op_growth]) AS x,
       unnest([per_ok, pbr_ok, roe_ok, sales_growth_ok, op_growth_ok]) AS ok
FROM run_metrics
