SELECT * FROM (
    SELECT code,
           (SELECT count(*) FROM disclosures t WHERE t.code = k.code) AS n_filings,
           (SELECT count(*) FROM daily_bars t WHERE t.code = k.code) AS n_bars,
           (SELECT count(*) FROM listing t WHERE t.code = k.code) AS n_listed,
           (SELECT count(DISTINCT issuer_name) FROM listing t WHERE t.code = k.code) AS n_names
    FROM (SELECT code FROM disclosures UNION SELECT code FROM daily_bars
          UNION SELECT code FROM listing) k
)
WHERE code IS NOT NULL AND (n_filings = 0 OR n_bars = 0 OR n_listed <> 1)
