-- uses: trailing_year_filings as disclosures, fiscal_quarter_figures, parsed_bars
WITH newest AS (
    FROM fiscal_quarter_figures
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY fiscal_year DESC, fiscal_quarter DESC) = 1
), prices AS (
    SELECT code, last(price ORDER BY seq) AS price
    FROM parsed_bars
    WHERE bar_date = (
        SELECT max(bar_date) FROM daily_bars
        WHERE isodow(bar_date) <= 5 AND bar_date BETWEEN DATE '2024-07-19' AND DATE '2024-08-17')
    GROUP BY code
)
SELECT q.code, q.fiscal_year, q.fiscal_quarter, price,
       nullif(price / (q.ttm_eps + 0), 'NaN') AS per, nullif(price / (q.bps + 0), 'NaN') AS pbr,
       nullif(q.ttm_eps / (q.bps + 0) * 100, 'NaN') AS roe,
       nullif((q.ttm_sales - y.ttm_sales) / abs(y.ttm_sales) * 100, 'NaN') AS sales_growth,
       nullif((q.ttm_op - y.ttm_op) / abs(y.ttm_op) * 100, 'NaN') AS op_growth
FROM newest q
JOIN prices USING (code)
JOIN fiscal_quarter_figures y
  ON y.code = q.code AND y.fiscal_year = q.fiscal_year - 1 AND y.fiscal_quarter = q.fiscal_quarter
WHERE per > 0 AND per <= 20 AND pbr > 0 AND pbr <= 3
  AND roe >= 10 AND sales_growth >= 10 AND op_growth >= 10
