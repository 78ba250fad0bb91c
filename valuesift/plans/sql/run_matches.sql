-- Per row of "runs": every matching combination of code, bar and listing row.
-- uses: run_bar_metrics
SELECT run_date, code, if(EXISTS (FROM listing), issuer_name, '') AS company_name,
       price, per, pbr, roe, sales_growth, op_growth
FROM run_bar_metrics LEFT JOIN listing USING (code)
WHERE passes
