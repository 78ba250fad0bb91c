-- Every start of the screen, which sees the rows received by then.
SELECT run_id, run_date, started_at AS known_at FROM run_schedule
