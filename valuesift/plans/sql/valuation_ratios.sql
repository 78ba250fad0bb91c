-- uses: default_run as runs, run_bar_metrics
SELECT code, if(EXISTS (FROM listing), issuer_name, '') AS company_name,
       price, eps, bps, per, pbr, roe
FROM run_bar_metrics LEFT JOIN listing USING (code)
