-- uses: latest_values
SELECT now.code, now.sales AS sales_now, prev.sales AS sales_prev,
       now.op AS op_now, prev.op AS op_prev,
       nullif((now.sales - prev.sales) / abs(prev.sales) * 100, 'NaN') AS sales_growth,
       nullif((now.op - prev.op) / abs(prev.op) * 100, 'NaN') AS op_growth
FROM latest_values now
LEFT JOIN latest_values prev ON prev.code = now.code AND prev.period = 'prior'
WHERE now.period = 'current'
