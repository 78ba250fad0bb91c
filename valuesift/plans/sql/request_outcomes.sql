-- uses: opened_pages
SELECT feed_id, run_date, endpoint, request_date,
       if(first_ending < first_absent, ending, 'missing_page') AS outcome,
       least(first_ending, first_absent)::INT AS end_page, len(numbers) AS n_pages
FROM (
    SELECT *, list_filter(range(len(numbers) + 1), lambda n: n NOT IN numbers)[1] AS first_absent
    FROM (
        SELECT feed_id, run_date, endpoint, request_date, list(page_no) AS numbers,
               min(page_no) FILTER (ending IS NOT NULL AND page_no >= 0) AS first_ending,
               arg_min(ending, page_no) FILTER (ending IS NOT NULL AND page_no >= 0) AS ending
        FROM opened_pages
        GROUP BY ALL
    )
)
