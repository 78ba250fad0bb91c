WITH sessions AS (
    SELECT DISTINCT bar_date AS session_date FROM daily_bars WHERE isodow(bar_date) <= 5
), steps AS (
    SELECT code, bar_date, lead(bar_date) OVER (PARTITION BY code ORDER BY bar_date) AS next_date
    FROM (SELECT DISTINCT code, bar_date FROM daily_bars WHERE isodow(bar_date) <= 5)
    WHERE code IS NOT NULL
)
SELECT code, min(session_date) AS first_missing, max(session_date) AS last_missing,
       count(*) AS n_sessions
FROM steps JOIN sessions ON session_date > bar_date AND session_date < next_date
GROUP BY code, bar_date
