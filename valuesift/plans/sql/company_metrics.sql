-- uses: default_run as runs, run_metrics
SELECT code, (SELECT min(sector_name) FROM listing l WHERE l.code = m.code) AS sector_name,
       price, per, pbr, roe, sales_growth, op_growth,
       per_ok, pbr_ok, roe_ok, sales_growth_ok, op_growth_ok, passes
FROM run_metrics m
