-- uses: adjusted_closes
WITH nearby AS (
    SELECT *, bar_date - disc_date AS days
    FROM (SELECT DISTINCT code, disc_date FROM disclosures WHERE doc_type = 'results')
    JOIN adjusted_closes USING (code)
)
SELECT code, disc_date,
       max(bar_date) FILTER (days BETWEEN -6 AND 0) AS before_date,
       min(bar_date) FILTER (days BETWEEN 1 AND 7) AS after_date,
       min(bar_date) FILTER (days BETWEEN 90 AND 96) AS release_date,
       arg_min(adj_close, days) FILTER (days BETWEEN 1 AND 7)
           / arg_max(adj_close, days) FILTER (days BETWEEN -6 AND 0) AS reaction,
       arg_min(adj_close, days) FILTER (days BETWEEN 90 AND 96)
           / arg_min(adj_close, days) FILTER (days BETWEEN 1 AND 7) AS delay_drift
FROM nearby
GROUP BY code, disc_date
HAVING before_date IS NOT NULL AND after_date IS NOT NULL
