-- uses: metric_history, parsed_filings, upsert_daily_bars
WITH filed AS (
    SELECT run_date, code, session_date, max(disc_date) FILTER (eps IS NOT NULL) AS eps_date,
           max(disc_date) FILTER (bps IS NOT NULL) AS bps_date
    FROM metric_history JOIN parsed_filings USING (code)
    WHERE run_date - disc_date BETWEEN 91 AND 120 AND isodow(disc_date) <= 5
    GROUP BY run_date, code, session_date
), factors AS (
    SELECT run_date, code, product(if(bar_date > eps_date, adj_factor, 1)) AS eps_factor,
           product(if(bar_date > bps_date, adj_factor, 1)) AS bps_factor
    FROM filed JOIN upsert_daily_bars USING (code)
    WHERE bar_date <= session_date AND isodow(bar_date) <= 5
      AND isfinite(adj_factor) AND adj_factor > 0 AND adj_factor <> 1
    GROUP BY run_date, code
)
SELECT run_date, code, eps_factor, bps_factor,
       per AS screened_per, pbr AS screened_pbr, passes AS screened_passes,
       per / eps_factor AS adjusted_per, pbr / bps_factor AS adjusted_pbr,
       (adjusted_per > 0 AND adjusted_per <= 20 AND adjusted_pbr > 0 AND adjusted_pbr <= 3
        AND roe * (eps_factor / bps_factor) >= 10
        AND sales_growth >= 10 AND op_growth >= 10) IS TRUE AS adjusted_passes
FROM metric_history JOIN factors USING (run_date, code)
WHERE eps_factor <> 1 OR bps_factor <> 1
