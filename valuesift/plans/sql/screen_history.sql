-- uses: scheduled_runs as runs, run_matches
SELECT * FROM run_matches
