-- uses: default_run as runs, run_metrics, parsed_bars
SELECT DISTINCT code, bar_date, eps, bps
FROM run_metrics JOIN parsed_bars b USING (code)
WHERE roe_ok AND sales_growth_ok AND op_growth_ok
  AND isodow(bar_date) <= 5 AND bar_date > DATE '2024-05-16'
  AND b.price / eps > 0 AND b.price / eps <= 20 AND b.price / bps > 0 AND b.price / bps <= 3
