-- uses: metric_history
WITH RECURSIVE clipped AS (
    SELECT run_date, sector_name, count(*) AS n_start, 0 AS n_rounds, list(per) AS kept
    FROM metric_history
    WHERE isfinite(per) AND per > 0
    GROUP BY run_date, sector_name
    UNION ALL
    SELECT run_date, sector_name, n_start, n_rounds + 1, inliers
    FROM (
        SELECT *, list_filter(kept, lambda x: abs(x - mean) <= 3 * deviation) AS inliers
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM clipped)
        WHERE deviation > 0
    )
    WHERE len(inliers) < len(kept)
)
SELECT run_date, sector_name, n_start, n_rounds, len(kept) AS n_kept,
       list_avg(kept) AS mean_per, list_max(kept) AS max_per
FROM clipped
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY run_date, sector_name)
