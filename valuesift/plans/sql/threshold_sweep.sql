-- uses: metric_history
WITH grid AS (
    FROM unnest([10, 15, 20, 25, 30]) a(per_max), unnest([1, 2, 3, 4, 5]) b(pbr_max),
         unnest([5, 10, 15]) c(roe_min), unnest([0, 10, 20]) d(sales_growth_min),
         unnest([0, 10, 20]) e(op_growth_min)
)
SELECT grid.*, count(code) AS n_matches, count(DISTINCT code) AS n_codes,
       count(DISTINCT run_date) AS n_run_dates
FROM grid LEFT JOIN (FROM metric_history WHERE per > 0 AND pbr > 0)
  ON per <= per_max AND pbr <= pbr_max AND roe >= roe_min
 AND sales_growth >= sales_growth_min AND op_growth >= op_growth_min
GROUP BY ALL
