SELECT run_date, purpose, anchor - days_back AS request_date, anchor, days_back,
       strftime(anchor - days_back, '%Y%m%d') AS date_key
FROM (
    SELECT run_date, purpose, run_date - if(purpose = 'prior', 455, 90) AS anchor,
           unnest(if(purpose = 'price', range(0, 30), range(1, 31)))::INT AS days_back
    FROM (SELECT DISTINCT run_date, unnest(['current', 'prior', 'price']) AS purpose
          FROM run_schedule)
)
WHERE isodow(anchor - days_back) <= 5
