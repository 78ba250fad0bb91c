-- uses: run_input_checks, screen_history as matches, match_digests
SELECT run_date, status,
       if(status = 'ok', coalesce(n_matches, 0), NULL) AS n_matches,
       if(status = 'ok', coalesce(body, '本日の該当銘柄なし'), NULL) AS body,
       if(run_date < DATE '2024-06-01', 1, 2) AS start_no
FROM run_input_checks LEFT JOIN match_digests USING (run_date)
