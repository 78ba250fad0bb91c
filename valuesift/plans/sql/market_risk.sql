-- uses: metric_history, adjusted_closes
WITH closes AS (
    SELECT *, dense_rank() OVER (ORDER BY bar_date) AS session_no FROM adjusted_closes
), returns AS (
    SELECT code, bar_date, own, avg(own) OVER (PARTITION BY bar_date) AS market
    FROM (
        SELECT now.code, now.bar_date, now.adj_close / prev.adj_close - 1 AS own
        FROM closes now
        JOIN closes prev ON prev.code = now.code AND prev.session_no = now.session_no - 1
    )
)
SELECT run_date, m.code, passes, count(own) AS n_returns,
       CASE WHEN n_returns >= 20 THEN stddev_samp(own) END AS volatility,
       CASE WHEN n_returns >= 20 AND min(market) < max(market)
            THEN covar_samp(own, market) / var_samp(market) END AS beta
FROM metric_history m
LEFT JOIN returns r ON r.code = m.code AND bar_date BETWEEN run_date - 454 AND run_date - 90
GROUP BY run_date, m.code, passes
