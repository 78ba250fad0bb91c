-- The rows and labels that forecast_miss_model scores.
-- uses: parsed_filings, fiscal_quarter_figures
SELECT code, fiscal_year, disc_date, forecast_op, ytd_op < forecast_op AS missed
FROM (
    FROM parsed_filings
    WHERE code IS NOT NULL AND fiscal_year IS NOT NULL AND disc_date IS NOT NULL
      AND fiscal_quarter = 3 AND isfinite(op) AND isfinite(forecast_op)
    QUALIFY row_number() OVER (PARTITION BY code, fiscal_year ORDER BY disc_date, seq) = 1
)
LEFT JOIN (FROM fiscal_quarter_figures WHERE fiscal_quarter = 4) USING (code, fiscal_year)
WHERE disc_date >= DATE '2024-01-01'
