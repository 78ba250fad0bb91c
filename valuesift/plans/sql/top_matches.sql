-- uses: metric_history
SELECT run_date,
       (row_number() OVER (PARTITION BY run_date ORDER BY per, roe DESC, code))::INT AS place, code,
       (SELECT min(issuer_name) FROM listing l WHERE l.code = m.code) AS company_name,
       per, roe, count(*) OVER (PARTITION BY run_date) AS n_matches
FROM metric_history m
WHERE passes
QUALIFY place <= 20
