-- Every filing with its measures as numbers.
SELECT * EXCLUDE (sales, op, eps, bps, forecast_sales, forecast_op, remarks),
       try_cast(regexp_extract(
           COLUMNS(['sales', 'op', 'eps', 'bps', 'forecast_sales', 'forecast_op']),
           '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity)))[[:space:]]*$',
           1
       ) AS DOUBLE)
FROM disclosures
