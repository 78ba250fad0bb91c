-- uses: valuation_ratios, forecast_growth
SELECT code, company_name, price, per, pbr, roe, sales_growth, op_growth
FROM valuation_ratios JOIN forecast_growth USING (code)
WHERE per > 0 AND per <= 20 AND pbr > 0 AND pbr <= 3
  AND roe >= 10 AND sales_growth >= 10 AND op_growth >= 10
