-- Each distinct page with its parsed body, its payload key and the outcome that it would set.
SELECT *,
       CASE WHEN status IS NULL OR status >= 400 THEN 'http_error'
            WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'bad_json'
            WHEN payload_key IS NULL
              OR coalesce((doc -> 'pagination_key')::VARCHAR, 'null')
                 IN ('null', 'false', '0', '0.0', '""', '[]', '{}') THEN 'complete' END AS ending
FROM (
    SELECT *, list_filter(json_keys(doc), lambda k: json_type(doc, '/' || k) = 'ARRAY')[1]
                  AS payload_key
    FROM (
        SELECT DISTINCT feed_id, run_date, endpoint, request_date, page_no, status,
               try_cast(body AS JSON) AS doc
        FROM landed_pages
    )
)
