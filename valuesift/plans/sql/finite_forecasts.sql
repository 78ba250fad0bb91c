-- One row per dated filing and finite forecast in it.
-- uses: parsed_filings
SELECT * FROM (
    SELECT seq, code, forecast_year, disc_date,
           unnest(['forecast_sales', 'forecast_op']) AS measure,
           unnest([forecast_sales, forecast_op]) AS x
    FROM parsed_filings
    WHERE code IS NOT NULL AND disc_date IS NOT NULL AND forecast_year IS NOT NULL
)
WHERE isfinite(x)
