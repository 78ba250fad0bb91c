-- uses: request_calendar
WITH counted AS (
    SELECT *, if(purpose = 'price',
                 (SELECT count(*) FROM daily_bars WHERE bar_date = request_date),
                 (SELECT count(*) FROM disclosures WHERE disc_date = request_date)) AS n
    FROM request_calendar
)
SELECT run_date, run_date - 90 AS anchor,
       (sum(n) FILTER (purpose = 'current'))::BIGINT AS n_current,
       (sum(n) FILTER (purpose = 'prior'))::BIGINT AS n_prior,
       max(request_date) FILTER (purpose = 'price' AND n > 0) AS session_date,
       coalesce(arg_max(n, request_date) FILTER (purpose = 'price' AND n > 0), 0) AS n_bars,
       CASE WHEN n_current = 0 THEN 'no_current_filings'
            WHEN n_prior = 0 THEN 'no_prior_filings'
            WHEN session_date IS NULL THEN 'no_prices'
            ELSE 'ok' END AS status
FROM counted
GROUP BY run_date
