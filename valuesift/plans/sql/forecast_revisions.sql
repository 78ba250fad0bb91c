-- uses: finite_forecasts
SELECT *, (new_value - old_value) / abs(old_value) * 100 AS change_pct
FROM (
    SELECT seq, measure, code, forecast_year, disc_date,
           lag(x) OVER (PARTITION BY code, forecast_year, measure ORDER BY disc_date, seq)
               AS old_value,
           x AS new_value
    FROM finite_forecasts
)
WHERE new_value <> old_value
