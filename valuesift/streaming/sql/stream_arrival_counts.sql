SELECT source, arrival_date, count(*) AS n_rows,
       count(*) FILTER (arrival_date - day > 90) AS n_late,
       count(*) FILTER (day IS NULL) AS n_undated, max(arrival_date - day)::INT AS max_delay_days
FROM (
    SELECT source, day, (received_at AT TIME ZONE 'UTC')::DATE AS arrival_date
    FROM (SELECT 'disclosures' AS source, disc_date AS day, received_at FROM disclosures
          UNION ALL
          SELECT 'daily_bars', bar_date, received_at FROM daily_bars)
)
GROUP BY source, arrival_date
