-- uses: parsed_filings
SELECT code, max(disc_date) AS last_date,
       last(sales ORDER BY disc_date, seq) FILTER (sales IS NOT NULL) AS sales,
       last(op ORDER BY disc_date, seq) FILTER (op IS NOT NULL) AS op,
       last(eps ORDER BY disc_date, seq) FILTER (eps IS NOT NULL) AS eps,
       last(bps ORDER BY disc_date, seq) FILTER (bps IS NOT NULL) AS bps
FROM parsed_filings
WHERE code IS NOT NULL AND isodow(disc_date) <= 5
GROUP BY code
