-- uses: scheduled_runs as runs, run_metrics
SELECT run_date, code,
       (SELECT min(sector_name) FROM listing l WHERE l.code = m.code) AS sector_name,
       session_date, price, per, pbr, roe, sales_growth, op_growth, passes
FROM run_metrics m
