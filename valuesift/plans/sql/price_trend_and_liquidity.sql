-- uses: adjusted_closes
SELECT code, bar_date, count(*) OVER recent AS n_recent, avg(adj_close) OVER recent AS mean_close,
       avg(close_price * volume) OVER recent AS mean_turnover,
       adj_close / max(adj_close) OVER one_year AS to_peak
FROM adjusted_closes
WINDOW recent AS (PARTITION BY code ORDER BY bar_date RANGE INTERVAL 29 DAYS PRECEDING),
       one_year AS (PARTITION BY code ORDER BY bar_date RANGE INTERVAL 364 DAYS PRECEDING)
