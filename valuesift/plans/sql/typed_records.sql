-- Every record with its date and with its measures as numbers.
-- uses: page_records
SELECT * EXCLUDE (sales, op, eps, bps, price),
       try_cast(regexp_extract(
           COLUMNS(['sales', 'op', 'eps', 'bps', 'price']),
           '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity)))[[:space:]]*$',
           1
       ) AS DOUBLE),
       coalesce(try_cast(regexp_extract(record ->> 'DiscDate', '^\d{4}-\d\d-\d\d$') AS DATE),
                request_date) AS disc_date
FROM (
    SELECT *, record ->> 'Sales' AS sales, record ->> 'OP' AS op, record ->> 'EPS' AS eps,
           record ->> 'BPS' AS bps, record ->> 'C' AS price
    FROM page_records
)
