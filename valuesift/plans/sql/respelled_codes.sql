WITH spelled AS (
    SELECT code, source,
           ltrim(upper(trim(translate(code,
               '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ'
               || 'ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ' || chr(12288) || chr(9),
               '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz  '), ' ')), '0')
           AS plain
    FROM (SELECT code, 'filing' AS source FROM disclosures
          UNION ALL SELECT code, 'bar' FROM daily_bars
          UNION ALL SELECT code, 'listing' FROM listing)
), listed AS (
    SELECT plain, min(code) AS listed_code
    FROM spelled
    WHERE source = 'listing' AND plain <> ''
    GROUP BY plain
    HAVING count(DISTINCT code) = 1
)
SELECT code, listed_code, count(*) FILTER (source = 'filing') AS n_filings,
       count(*) FILTER (source = 'bar') AS n_bars
FROM spelled JOIN listed USING (plain)
WHERE code <> listed_code
GROUP BY code, listed_code
