-- uses: fiscal_quarter_figures
WITH growths AS (
    SELECT q.code, q.fiscal_year, q.fiscal_quarter,
           nullif((q.ytd_sales - y.ytd_sales) / abs(y.ytd_sales) * 100, 'NaN') AS sales_growth,
           nullif((q.ytd_op - y.ytd_op) / abs(y.ytd_op) * 100, 'NaN') AS op_growth,
           (sales_growth >= 10 AND op_growth >= 10) IS TRUE AS good,
           q.fiscal_year * 4 + q.fiscal_quarter AS quarter_no
    FROM fiscal_quarter_figures q
    LEFT JOIN fiscal_quarter_figures y
      ON y.code = q.code AND y.fiscal_year = q.fiscal_year - 1
     AND y.fiscal_quarter = q.fiscal_quarter
)
SELECT code, fiscal_year, fiscal_quarter, sales_growth, op_growth,
       if(good, row_number() OVER (PARTITION BY code, good, stretch ORDER BY quarter_no), 0)::INT
           AS streak
FROM (
    SELECT *,
           quarter_no - row_number() OVER (PARTITION BY code, good ORDER BY quarter_no) AS stretch
    FROM growths
)
