-- uses: parsed_filings
SELECT disc_no, seq, code, disc_date, sales, op, eps, bps,
       (min(received_at) OVER (PARTITION BY disc_no)) AT TIME ZONE 'UTC' AS first_received_at
FROM parsed_filings
WHERE disc_no IS NOT NULL AND code IS NOT NULL AND disc_date IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY disc_no)
