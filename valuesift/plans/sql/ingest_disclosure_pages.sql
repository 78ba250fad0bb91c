-- uses: typed_records, newest_fetches
SELECT feed_id, request_date, page_no, record_no, run_date, code, disc_date, sales, op, eps, bps
FROM typed_records JOIN newest_fetches USING (feed_id, endpoint, request_date, run_date)
WHERE endpoint = '/fins/summary' AND code IS NOT NULL
