-- The exact counts that approx_window_companies estimates.
-- uses: request_calendar
SELECT run_date, purpose, count(day) AS n_rows, count(DISTINCT code) AS n_companies
FROM request_calendar
LEFT JOIN (
    SELECT false AS is_bar, disc_date AS day, code FROM disclosures
    UNION ALL
    SELECT true, bar_date, code FROM daily_bars
) ON day = request_date AND is_bar = (purpose = 'price')
GROUP BY run_date, purpose
