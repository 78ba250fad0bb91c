-- uses: request_calendar
WITH needed AS (
    SELECT if(purpose = 'price', 'daily_bars', 'disclosures') AS source, request_date,
           count(DISTINCT run_date) AS n_runs
    FROM request_calendar
    GROUP BY ALL
), found AS (
    SELECT 'disclosures' AS source, disc_date AS request_date, seq, code FROM disclosures
    UNION ALL
    SELECT 'daily_bars', bar_date, seq, code FROM daily_bars
)
SELECT source, request_date, count(seq) AS n_rows, count(DISTINCT code) AS n_codes, n_runs
FROM needed LEFT JOIN found USING (source, request_date)
GROUP BY ALL
