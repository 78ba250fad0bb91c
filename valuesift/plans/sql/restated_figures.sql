-- uses: parsed_filings
WITH reported AS (
    SELECT code, fiscal_year, fiscal_quarter, disc_date, seq,
           unnest(['sales', 'op', 'eps', 'bps']) AS measure, unnest([sales, op, eps, bps]) AS x
    FROM parsed_filings
    WHERE code IS NOT NULL AND disc_date IS NOT NULL AND fiscal_year IS NOT NULL
      AND fiscal_quarter BETWEEN 1 AND 4
)
SELECT code, fiscal_year, fiscal_quarter, measure,
       first(x ORDER BY disc_date, seq) AS original_value,
       last(x ORDER BY disc_date, seq) AS final_value,
       min(disc_date) AS original_date, max(disc_date) AS final_date,
       count(*) FILTER (x <> previous) AS n_changes
FROM (
    SELECT *, lag(x) OVER (PARTITION BY code, fiscal_year, fiscal_quarter, measure
                           ORDER BY disc_date, seq) AS previous
    FROM reported
    WHERE isfinite(x)
)
GROUP BY code, fiscal_year, fiscal_quarter, measure
HAVING original_value <> final_value
