-- uses: metric_verdicts, successful_runs
WITH states AS (
    SELECT run_date, code, bool_and(ok) AS passes,
           string_agg(metric, ',' ORDER BY metric_no) FILTER (NOT ok) AS failing
    FROM metric_verdicts
    GROUP BY run_date, code
), now AS (
    SELECT run_no, code, passes, failing FROM successful_runs JOIN states USING (run_date)
), prev AS (
    SELECT run_no, code, passes, failing
    FROM successful_runs r JOIN states s ON s.run_date = r.previous_date
)
SELECT run_date, code, previous_date, if(now.passes, 'entered', 'left') AS change,
       if(previous_date IS NULL, NULL, coalesce(now.failing, prev.failing, 'no_filing')) AS reason
FROM now FULL JOIN prev USING (run_no, code) JOIN successful_runs USING (run_no)
WHERE (now.passes IS TRUE) <> (prev.passes IS TRUE)
