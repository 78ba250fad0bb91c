-- The message of each feed and run date that has rows in "matches".
-- uses: match_entries
SELECT feed_id, run_date, count(*) AS n_matches,
       '【割安成長株スクリーニング】' || count(*) || '銘柄' || chr(10) || chr(10)
       || string_agg(entry, chr(10) ORDER BY code, entry) AS body
FROM (FROM match_entries UNION ALL BY NAME SELECT 0 AS feed_id, NULL::DATE AS run_date WHERE false)
GROUP BY feed_id, run_date
