-- Per row of "runs": its price session, if it has one.
SELECT run_id, known_at, max(bar_date) AS session_date
FROM runs
JOIN (SELECT bar_date, min(received_at) AS received_at FROM daily_bars GROUP BY bar_date)
  ON bar_date BETWEEN run_date - 119 AND run_date - 90
WHERE isodow(bar_date) <= 5 AND received_at <= known_at
GROUP BY ALL
