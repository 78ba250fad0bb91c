-- uses: metric_history
SELECT run_date, code, sector_name, count(*) OVER peers AS n_peers,
       rank() OVER (peers ORDER BY per) AS per_rank, rank() OVER (peers ORDER BY pbr) AS pbr_rank,
       rank() OVER (peers ORDER BY roe DESC) AS roe_rank,
       per / median(per) OVER peers AS per_to_median
FROM metric_history
WHERE sector_name IS NOT NULL AND isfinite(per) AND per > 0 AND isfinite(pbr) AND pbr > 0
  AND isfinite(roe)
WINDOW peers AS (PARTITION BY run_date, sector_name)
