-- uses: page_records
SELECT endpoint, run_date, field, count(*) AS n_records,
       count(*) FILTER (kind IS NULL) AS n_absent, count(*) FILTER (kind = 'NULL') AS n_null,
       count(*) FILTER (kind = 'VARCHAR') AS n_string,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
       count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS n_other
FROM (
    SELECT endpoint, run_date, field, json_type(record, '/' || field) AS kind
    FROM page_records
    JOIN (SELECT DISTINCT endpoint, unnest(json_keys(record)) AS field FROM page_records)
    USING (endpoint)
)
GROUP BY ALL
