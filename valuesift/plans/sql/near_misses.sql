-- uses: metric_verdicts
SELECT run_date, code, metric AS failed_metric, x AS metric_value,
       CASE WHEN x IS NULL THEN 'missing' WHEN metric_no > 2 THEN 'too_low'
            WHEN x <= 0 THEN 'not_positive' ELSE 'too_high' END AS reason
FROM metric_verdicts
WHERE NOT ok
QUALIFY count(*) OVER (PARTITION BY run_date, code) = 1
