-- uses: parsed_filings
WITH quarters AS (
    SELECT code, fiscal_year, fiscal_quarter, min(disc_date) AS first_date,
           last(sales ORDER BY disc_date, seq) FILTER (isfinite(sales)) AS ytd_sales,
           last(op ORDER BY disc_date, seq) FILTER (isfinite(op)) AS ytd_op,
           last(eps ORDER BY disc_date, seq) FILTER (isfinite(eps)) AS ytd_eps,
           last(bps ORDER BY disc_date, seq) FILTER (isfinite(bps)) AS bps
    FROM parsed_filings
    WHERE code IS NOT NULL AND disc_date IS NOT NULL AND fiscal_year IS NOT NULL
      AND fiscal_quarter BETWEEN 1 AND 4
    GROUP BY code, fiscal_year, fiscal_quarter
)
SELECT q.*,
       if(q.fiscal_quarter = 1, q.ytd_sales, q.ytd_sales - p.ytd_sales) AS quarter_sales,
       if(q.fiscal_quarter = 1, q.ytd_op, q.ytd_op - p.ytd_op) AS quarter_op,
       if(q.fiscal_quarter = 4, q.ytd_sales, q.ytd_sales + e.ytd_sales - y.ytd_sales) AS ttm_sales,
       if(q.fiscal_quarter = 4, q.ytd_op, q.ytd_op + e.ytd_op - y.ytd_op) AS ttm_op,
       if(q.fiscal_quarter = 4, q.ytd_eps, q.ytd_eps + e.ytd_eps - y.ytd_eps) AS ttm_eps
FROM quarters q
LEFT JOIN quarters p
  ON p.code = q.code AND p.fiscal_year = q.fiscal_year AND p.fiscal_quarter = q.fiscal_quarter - 1
LEFT JOIN quarters e
  ON e.code = q.code AND e.fiscal_year = q.fiscal_year - 1 AND e.fiscal_quarter = 4
LEFT JOIN quarters y
  ON y.code = q.code AND y.fiscal_year = q.fiscal_year - 1 AND y.fiscal_quarter = q.fiscal_quarter
