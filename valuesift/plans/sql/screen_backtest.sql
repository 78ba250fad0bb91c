-- uses: forward_returns
WITH means AS (
    SELECT run_date, count(*) AS n_codes, count(*) FILTER (passes) AS n_matches,
           avg(gross_return) FILTER (passes) AS match_return, avg(gross_return) AS universe_return
    FROM forward_returns
    GROUP BY run_date
), rebalancings AS (
    FROM means QUALIFY run_date = min(run_date) OVER (PARTITION BY date_trunc('month', run_date))
)
SELECT m.*, product(coalesce(r.match_return, 1)) AS match_wealth,
       product(r.universe_return) AS universe_wealth
FROM means m JOIN rebalancings r ON r.run_date <= m.run_date
GROUP BY ALL
