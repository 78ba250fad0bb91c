-- The run dates that pass their input checks, numbered.
-- uses: run_input_checks
SELECT run_date, row_number() OVER w AS run_no, lag(run_date) OVER w AS previous_date
FROM run_input_checks
WHERE status = 'ok'
WINDOW w AS (ORDER BY run_date)
