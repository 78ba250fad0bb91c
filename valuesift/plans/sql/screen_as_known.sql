-- uses: started_runs as runs, run_metrics
SELECT run_id, code, run_date, session_date, price, per, pbr, roe, sales_growth, op_growth
FROM run_metrics
WHERE passes
