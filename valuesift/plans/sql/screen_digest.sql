-- uses: value_growth_screen as matches, match_digests
SELECT coalesce(max(n_matches), 0) AS n_matches, coalesce(max(body), '本日の該当銘柄なし') AS body
FROM match_digests
