-- uses: upsert_daily_bars
SELECT code, bar_date, price AS close_price, price * coalesce(later_splits, 1) AS adj_close, volume
FROM (
    SELECT *, product(if(isfinite(adj_factor) AND adj_factor > 0, adj_factor, 1)) OVER (
                  PARTITION BY code ORDER BY bar_date
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_splits
    FROM upsert_daily_bars
    WHERE isodow(bar_date) <= 5
)
WHERE isfinite(price) AND price > 0
