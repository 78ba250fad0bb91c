-- Per landed run: its price session and its status.
-- uses: needed_records, request_outcomes
SELECT feed_id, run_date, max(request_date) FILTER (purpose = 'price') AS session_date,
       CASE WHEN count(*) FILTER (purpose = 'current') = 0 THEN 'no_current_filings'
            WHEN count(*) FILTER (purpose = 'prior') = 0 THEN 'no_prior_filings'
            WHEN session_date IS NULL THEN 'no_prices'
            WHEN NOT has_list THEN 'listing_failed'
            ELSE 'ok' END AS status
FROM (
    SELECT feed_id, run_date,
           bool_or(endpoint = '/listed/info' AND request_date IS NULL AND outcome = 'complete')
               AS has_list
    FROM request_outcomes
    GROUP BY ALL
)
LEFT JOIN needed_records USING (feed_id, run_date)
GROUP BY feed_id, run_date, has_list
