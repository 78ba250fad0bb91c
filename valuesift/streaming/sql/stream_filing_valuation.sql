-- uses: parsed_filings, parsed_bars
SELECT DISTINCT f.seq AS filing_seq, b.seq AS bar_seq, f.code, disc_date, price,
       nullif(price / (eps + 0), 'NaN') AS per, nullif(price / (bps + 0), 'NaN') AS pbr
FROM parsed_filings f JOIN parsed_bars b ON b.code = f.code AND bar_date = disc_date
WHERE price IS NOT NULL AND (eps IS NOT NULL OR bps IS NOT NULL)
