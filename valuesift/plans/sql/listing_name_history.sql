-- uses: ingest_listing_pages
WITH snapshots AS (
    SELECT feed_id, run_date, row_number() OVER w AS snapshot_no, lead(run_date) OVER w AS next_date
    FROM (SELECT DISTINCT feed_id, run_date FROM ingest_listing_pages)
    WINDOW w AS (PARTITION BY feed_id ORDER BY run_date)
), sightings AS (
    SELECT *, snapshot_no - row_number() OVER (
                  PARTITION BY feed_id, code, company_name ORDER BY run_date) AS stretch
    FROM (SELECT feed_id, run_date, code, min(company_name) AS company_name
          FROM ingest_listing_pages GROUP BY ALL)
    JOIN snapshots USING (feed_id, run_date)
)
SELECT feed_id, code, min(run_date) AS valid_from, last(next_date ORDER BY run_date) AS valid_to,
       company_name
FROM sightings
GROUP BY feed_id, code, company_name, stretch
