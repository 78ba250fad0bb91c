-- One run per scheduled date, which sees all rows.
SELECT min(run_id) AS run_id, run_date, TIMESTAMPTZ 'infinity' AS known_at
FROM run_schedule
GROUP BY run_date
