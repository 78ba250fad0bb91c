-- uses: default_run as runs, run_metrics
SELECT code, session_date, price, per, pbr, roe, sales_growth, op_growth
FROM run_metrics
WHERE passes
