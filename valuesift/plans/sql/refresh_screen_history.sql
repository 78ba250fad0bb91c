-- uses: metric_history, runs_before_refresh as runs, run_metrics
SELECT run_date, code,
       CASE WHEN o.passes IS NULL THEN 'added'
            WHEN n.passes IS NULL THEN 'removed'
            WHEN [o.price, o.per, o.pbr, o.roe, o.sales_growth, o.op_growth]
               = [n.price, n.per, n.pbr, n.roe, n.sales_growth, n.op_growth] THEN 'same'
            ELSE 'updated' END AS change,
       n.price, n.per, n.pbr, n.roe, n.sales_growth, n.op_growth
FROM (FROM run_metrics WHERE passes) o
FULL JOIN (FROM metric_history WHERE passes) n USING (run_date, code)
