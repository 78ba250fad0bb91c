WITH filings AS (
    SELECT code, disc_date, date_trunc('month', disc_date)::DATE AS month_start,
           count(*) OVER (PARTITION BY disc_date) AS that_day
    FROM disclosures
    WHERE isodow(disc_date) <= 5
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
           AS month_start
    FROM filings
)
SELECT month_start, count(disc_date) AS n_filings, count(DISTINCT code) AS n_codes,
       count(DISTINCT code) / (SELECT nullif(count(DISTINCT code), 0) FROM filings) AS code_share,
       first(disc_date ORDER BY that_day DESC, disc_date) AS peak_date,
       coalesce(max(that_day), 0) AS peak_filings
FROM months LEFT JOIN filings USING (month_start)
GROUP BY month_start
