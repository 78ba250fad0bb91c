-- uses: default_run as runs, run_sessions, parsed_bars
SELECT session_date, seq, code, price FROM parsed_bars JOIN run_sessions ON bar_date = session_date
