-- uses: opened_pages, request_outcomes
SELECT * EXCLUDE (element), element ->> 'Code' AS code, element::VARCHAR AS record
FROM (
    SELECT p.feed_id, p.run_date, p.endpoint, p.request_date, page_no,
           generate_subscripts(json_extract(doc, '/' || payload_key)::JSON[], 1)::INT - 1
               AS record_no,
           payload_key, unnest(json_extract(doc, '/' || payload_key)::JSON[]) AS element
    FROM opened_pages p JOIN request_outcomes o
      ON o.feed_id = p.feed_id AND o.run_date = p.run_date AND o.endpoint = p.endpoint
     AND o.request_date IS NOT DISTINCT FROM p.request_date
    WHERE outcome = 'complete' AND page_no BETWEEN 0 AND end_page
)
WHERE json_type(element) = 'OBJECT'
