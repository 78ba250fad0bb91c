-- uses: screen_history as matches, match_entries
SELECT run_date, row_number() OVER (PARTITION BY run_date ORDER BY code, entry) AS entry_no,
       code, entry
FROM match_entries
