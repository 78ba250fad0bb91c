-- One run per scheduled date, which sees the rows received when the history was built.
-- uses: scheduled_runs
SELECT run_id, run_date, TIMESTAMPTZ '2024-08-14 01:00:00+00' AS known_at FROM scheduled_runs
