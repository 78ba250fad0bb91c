-- uses: metric_history
SELECT run_date, grouping(sector_name) = 1 AS is_total, sector_name, count(*) AS n_codes,
       count(*) FILTER (passes) AS n_matches,
       median(per) FILTER (isfinite(per) AND per > 0) AS median_per,
       median(pbr) FILTER (isfinite(pbr) AND pbr > 0) AS median_pbr,
       median(roe) FILTER (isfinite(roe)) AS median_roe
FROM metric_history
GROUP BY GROUPING SETS ((run_date, sector_name), (run_date))
