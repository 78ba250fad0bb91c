-- uses: parsed_bars
SELECT code, bar_date, seq, price, volume, adj_factor
FROM parsed_bars
WHERE code IS NOT NULL AND bar_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, bar_date ORDER BY seq DESC) = 1
