SELECT feed_id, date_trunc('minute', fetched_at AT TIME ZONE 'UTC') AS minute_start,
       count(*) AS n_calls, count(*) FILTER (status IS NULL OR status >= 400) AS n_failed,
       count(*) FILTER (status = 429) AS n_throttled, count(*) > 5 AS over_limit
FROM (SELECT DISTINCT * EXCLUDE (body) FROM landed_pages)
GROUP BY ALL
