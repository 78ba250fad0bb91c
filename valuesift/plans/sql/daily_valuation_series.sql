-- uses: adjusted_closes, parsed_filings
SELECT *, close_price / (eps + 0) AS per, close_price / (bps + 0) AS pbr
FROM (
    SELECT c.code, bar_date, close_price,
           arg_max(eps, (disc_date, seq)) FILTER (eps IS NOT NULL) AS eps,
           arg_max(bps, (disc_date, seq)) FILTER (bps IS NOT NULL) AS bps
    FROM adjusted_closes c LEFT JOIN parsed_filings f ON f.code = c.code AND disc_date < bar_date
    GROUP BY ALL
)
