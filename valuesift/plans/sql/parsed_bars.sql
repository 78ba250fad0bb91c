-- Every bar with its close as a number.
SELECT *,
       try_cast(regexp_extract(
           c,
           '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity)))[[:space:]]*$',
           1
       ) AS DOUBLE) AS price
FROM daily_bars
