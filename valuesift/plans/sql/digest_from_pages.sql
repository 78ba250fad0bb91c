-- uses: landed_run_statuses, screen_from_pages as matches, match_digests
SELECT feed_id, run_date, status,
       if(status = 'ok', coalesce(n_matches, 0), NULL) AS n_matches,
       if(status = 'ok', coalesce(body, '本日の該当銘柄なし'), NULL) AS body
FROM landed_run_statuses LEFT JOIN match_digests USING (feed_id, run_date)
