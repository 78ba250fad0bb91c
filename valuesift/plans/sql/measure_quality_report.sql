-- uses: parsed_filings, parsed_bars
WITH readings AS (
    SELECT unnest(['sales', 'op', 'eps', 'bps']) AS measure, d.disc_date AS day,
           unnest([d.sales, d.op, d.eps, d.bps]) AS raw, unnest([p.sales, p.op, p.eps, p.bps]) AS x
    FROM disclosures d JOIN parsed_filings p USING (seq)
    UNION ALL
    SELECT 'c', bar_date, c, price FROM parsed_bars
)
SELECT measure, date_trunc('month', day)::DATE AS month_start, count(*) AS n_rows,
       count(*) FILTER (raw IS NULL) AS n_null,
       count(*) FILTER (regexp_full_match(raw, '[[:space:]]*')) AS n_blank,
       count(*) FILTER (x IS NULL AND NOT regexp_full_match(raw, '[[:space:]]*')) AS n_unreadable,
       count(*) FILTER (isinf(x)) AS n_infinite,
       count(*) FILTER (x = 0) AS n_zero,
       count(*) FILTER (x < 0 AND isfinite(x)) AS n_negative,
       count(*) FILTER (x > 0 AND isfinite(x)) AS n_positive
FROM readings
GROUP BY ALL
