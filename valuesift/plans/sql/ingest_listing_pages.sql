-- uses: page_records, list_name_fields
SELECT feed_id, run_date, page_no, record_no, code, name_field,
       if(name_field IS NULL, '', json_extract_string(record, '/' || name_field)) AS company_name
FROM page_records JOIN list_name_fields USING (feed_id, run_date)
WHERE endpoint = '/listed/info' AND request_date IS NULL AND code IS NOT NULL
