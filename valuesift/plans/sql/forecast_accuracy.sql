-- uses: fiscal_quarter_figures, finite_forecasts
SELECT a.code, fiscal_year, a.measure, actual,
       first(x ORDER BY disc_date, seq) AS first_forecast,
       last(x ORDER BY disc_date, seq) AS last_forecast,
       (actual - first_forecast) / nullif(abs(first_forecast), 0) * 100 AS first_error_pct,
       (actual - last_forecast) / nullif(abs(last_forecast), 0) * 100 AS last_error_pct
FROM (
    SELECT *, unnest(['sales', 'op']) AS measure, unnest([ytd_sales, ytd_op]) AS actual
    FROM fiscal_quarter_figures
    WHERE fiscal_quarter = 4
) a
JOIN finite_forecasts f
  ON f.code = a.code AND forecast_year = fiscal_year AND f.measure = 'forecast_' || a.measure
WHERE actual IS NOT NULL AND disc_date < first_date
GROUP BY a.code, fiscal_year, a.measure, actual
