-- uses: page_records
SELECT * EXCLUDE (payload_key) FROM page_records
