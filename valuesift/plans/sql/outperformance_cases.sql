-- The rows and labels that outperformance_model scores.
-- uses: metric_history, forward_returns
SELECT run_date, code, beat_market
FROM metric_history
LEFT JOIN (
    SELECT run_date, code,
           gross_return > avg(gross_return) OVER (PARTITION BY run_date) AS beat_market
    FROM forward_returns
) USING (run_date, code)
WHERE run_date >= DATE '2024-08-01' AND isfinite(per) AND isfinite(pbr) AND isfinite(roe)
  AND isfinite(sales_growth) AND isfinite(op_growth)
