-- Per row of "runs", period and code: the latest number of each measure.
-- uses: parsed_filings
SELECT run_id, run_date, period, code,
       last(sales ORDER BY disc_date, seq) FILTER (sales IS NOT NULL) AS sales,
       last(op ORDER BY disc_date, seq) FILTER (op IS NOT NULL) AS op,
       last(eps ORDER BY disc_date, seq) FILTER (eps IS NOT NULL) AS eps,
       last(bps ORDER BY disc_date, seq) FILTER (bps IS NOT NULL) AS bps
FROM (SELECT *, unnest(['current', 'prior']) AS period, unnest([90, 455]) AS age FROM runs)
JOIN parsed_filings ON disc_date BETWEEN run_date - age - 30 AND run_date - age - 1
WHERE isodow(disc_date) <= 5 AND code IS NOT NULL AND received_at <= known_at
GROUP BY ALL
