-- uses: disclosure_windows, parsed_filings
SELECT period, code,
       last(sales ORDER BY disc_date, seq) FILTER (sales IS NOT NULL) AS sales,
       last(op ORDER BY disc_date, seq) FILTER (op IS NOT NULL) AS op,
       last(eps ORDER BY disc_date, seq) FILTER (eps IS NOT NULL) AS eps,
       last(bps ORDER BY disc_date, seq) FILTER (bps IS NOT NULL) AS bps,
       last(seq ORDER BY disc_date, seq) FILTER (sales IS NOT NULL) AS sales_seq,
       last(seq ORDER BY disc_date, seq) FILTER (op IS NOT NULL) AS op_seq,
       last(seq ORDER BY disc_date, seq) FILTER (eps IS NOT NULL) AS eps_seq,
       last(seq ORDER BY disc_date, seq) FILTER (bps IS NOT NULL) AS bps_seq,
       count(*) AS n_filings
FROM parsed_filings JOIN (SELECT seq, period FROM disclosure_windows) USING (seq)
WHERE code IS NOT NULL
GROUP BY period, code
