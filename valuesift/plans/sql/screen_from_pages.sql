-- uses: needed_records, landed_run_statuses, list_name_fields, ingest_listing_pages
WITH latest AS (
    SELECT feed_id, run_date, purpose, code,
           arg_max(COLUMNS(['sales', 'op', 'eps', 'bps']),
                   (disc_date, request_date, page_no, record_no))
    FROM needed_records
    GROUP BY feed_id, run_date, purpose, code
), prices AS (
    SELECT feed_id, run_date, code, price
    FROM needed_records JOIN landed_run_statuses USING (feed_id, run_date)
    WHERE status = 'ok' AND purpose = 'price' AND request_date = session_date
)
SELECT feed_id, run_date, code, if(f.name_field IS NULL, '', l.company_name) AS company_name, price,
       nullif(price / (now.eps + 0), 'NaN') AS per, nullif(price / (now.bps + 0), 'NaN') AS pbr,
       nullif(now.eps / (now.bps + 0) * 100, 'NaN') AS roe,
       nullif((now.sales - prev.sales) / abs(prev.sales) * 100, 'NaN') AS sales_growth,
       nullif((now.op - prev.op) / abs(prev.op) * 100, 'NaN') AS op_growth
FROM (FROM latest WHERE purpose = 'current') now
JOIN (FROM latest WHERE purpose = 'prior') prev USING (feed_id, run_date, code)
JOIN prices USING (feed_id, run_date, code)
LEFT JOIN list_name_fields f USING (feed_id, run_date)
LEFT JOIN (FROM ingest_listing_pages WHERE name_field IS NOT NULL) l USING (feed_id, run_date, code)
WHERE per > 0 AND per <= 20 AND pbr > 0 AND pbr <= 3
  AND roe >= 10 AND sales_growth >= 10 AND op_growth >= 10
