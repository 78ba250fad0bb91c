-- uses: metric_history
SELECT profile_id, run_date, code, per, pbr, roe, sales_growth, op_growth
FROM metric_history JOIN screen_profiles
  ON per > 0 AND per <= coalesce(nullif(per_max, 'NaN'), 20)
 AND pbr > 0 AND pbr <= coalesce(nullif(pbr_max, 'NaN'), 3)
 AND roe >= coalesce(nullif(roe_min, 'NaN'), 10)
 AND sales_growth >= coalesce(nullif(sales_growth_min, 'NaN'), 10)
 AND op_growth >= coalesce(nullif(op_growth_min, 'NaN'), 10)
