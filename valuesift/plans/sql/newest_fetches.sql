-- Per feed, endpoint and date: the latest run that fetched it completely.
-- uses: request_outcomes
SELECT feed_id, endpoint, request_date, max(run_date) AS run_date
FROM request_outcomes
WHERE outcome = 'complete'
GROUP BY ALL
