-- uses: parsed_filings
SELECT seq, code, disc_date, sales, op, eps, bps, forecast_sales, forecast_op FROM parsed_filings
