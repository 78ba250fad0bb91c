-- uses: company_metrics
WITH usable AS (
    FROM company_metrics WHERE isfinite(pbr) AND pbr > 0 AND isfinite(roe)
), fits AS (
    SELECT sector_name, count(*) AS n_fitted, regr_intercept(ln(pbr), roe) AS intercept,
           regr_slope(ln(pbr), roe) AS slope
    FROM usable
    GROUP BY sector_name
    HAVING count(DISTINCT roe) >= 3
)
SELECT code, sector_name, n_fitted, intercept, slope, exp(intercept + slope * roe) AS fair_pbr,
       pbr / fair_pbr AS pbr_to_fair
FROM usable JOIN fits USING (sector_name)
