-- A table of runs with only the default run date. A run sees the rows received by known_at.
SELECT 0 AS run_id, DATE '2024-08-14' AS run_date, TIMESTAMPTZ 'infinity' AS known_at
