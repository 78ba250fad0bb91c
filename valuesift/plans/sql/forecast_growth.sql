-- uses: parsed_filings
SELECT *, nullif((forecast_sales - sales) / abs(sales) * 100, 'NaN') AS sales_growth,
       nullif((forecast_op - op) / abs(op) * 100, 'NaN') AS op_growth
FROM (
    SELECT code,
           last(sales ORDER BY disc_date, seq) FILTER (sales IS NOT NULL) AS sales,
           last(op ORDER BY disc_date, seq) FILTER (op IS NOT NULL) AS op,
           last(forecast_sales ORDER BY disc_date, seq)
               FILTER (forecast_sales IS NOT NULL) AS forecast_sales,
           last(forecast_op ORDER BY disc_date, seq) FILTER (forecast_op IS NOT NULL) AS forecast_op
    FROM parsed_filings
    WHERE code IS NOT NULL AND isodow(disc_date) <= 5
      AND disc_date BETWEEN DATE '2024-04-16' AND DATE '2024-05-15'
    GROUP BY code
)
