-- uses: ingest_disclosure_pages, parse_measures
WITH fetched AS (
    SELECT request_date AS filing_date, code, sales, op, eps, bps FROM ingest_disclosure_pages
), tabled AS (
    SELECT disc_date AS filing_date, code, sales, op, eps, bps
    FROM parse_measures
    WHERE code IS NOT NULL
      AND disc_date IN (SELECT request_date FROM landed_pages WHERE endpoint = '/fins/summary')
), versions AS (
    SELECT *, 'both' AS side FROM (FROM fetched INTERSECT FROM tabled)
    UNION ALL SELECT *, 'pages' FROM (FROM fetched EXCEPT FROM tabled)
    UNION ALL SELECT *, 'table' FROM (FROM tabled EXCEPT FROM fetched)
)
SELECT filing_date, code,
       count(*) FILTER (side = 'both') AS n_both,
       count(*) FILTER (side = 'pages') AS n_only_pages,
       count(*) FILTER (side = 'table') AS n_only_table,
       CASE count(*) WHEN n_only_table THEN 'only_table' WHEN n_only_pages THEN 'only_pages'
                     WHEN n_both THEN 'same' ELSE 'different' END AS verdict
FROM versions
GROUP BY filing_date, code
