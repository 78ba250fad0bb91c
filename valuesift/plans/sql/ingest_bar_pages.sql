-- uses: typed_records, newest_fetches
SELECT feed_id, request_date AS bar_date, page_no, record_no, run_date, code, price
FROM typed_records JOIN newest_fetches USING (feed_id, endpoint, request_date, run_date)
WHERE endpoint = '/equities/bars/daily' AND code IS NOT NULL
