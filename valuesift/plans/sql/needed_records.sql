-- The filing and bar records that their own run reads, with the purpose.
-- uses: typed_records
SELECT *,
       CASE WHEN endpoint = '/fins/summary' AND run_date - request_date BETWEEN 91 AND 120
            THEN 'current'
            WHEN endpoint = '/fins/summary' AND run_date - request_date BETWEEN 456 AND 485
            THEN 'prior'
            WHEN endpoint = '/equities/bars/daily' AND run_date - request_date BETWEEN 90 AND 119
            THEN 'price' END AS purpose
FROM typed_records
WHERE isodow(request_date) <= 5 AND purpose IS NOT NULL
