-- uses: request_outcomes
WITH needed AS (
    SELECT feed_id, DATE '2024-08-21' - age::INT AS request_date,
           if(age > 455, 'prior', 'current') AS period
    FROM (SELECT feed_id, unnest(range(91, 121) || range(456, 486)) AS age
          FROM (SELECT DISTINCT feed_id FROM landed_pages))
)
SELECT feed_id, request_date, period, strftime(request_date, '%Y%m%d') AS date_key,
       count(outcome) AS n_attempts,
       coalesce(arg_max(outcome, run_date), 'never_requested') AS reason
FROM needed
LEFT JOIN (FROM request_outcomes WHERE endpoint = '/fins/summary') USING (feed_id, request_date)
WHERE isodow(request_date) <= 5
GROUP BY feed_id, request_date, period
HAVING count(*) FILTER (outcome = 'complete') = 0
