-- uses: value_growth_screen, screen_digest
SELECT DATE '2024-08-14' AS run_date, n_matches,
       (SELECT count(DISTINCT code) FROM value_growth_screen) AS n_codes, body
FROM screen_digest
UNION ALL
SELECT DATE '2024-08-13', 0, 0, '本日の該当銘柄なし'
