-- Per run whose company list has records: the field that holds the name, if any.
-- uses: page_records
SELECT feed_id, run_date,
       list_filter(flatten(list(json_keys(record) ORDER BY page_no, record_no)),
                   lambda k: contains(k, 'Name') AND NOT contains(k, 'English'))[1] AS name_field
FROM page_records
WHERE endpoint = '/listed/info' AND request_date IS NULL
GROUP BY feed_id, run_date
