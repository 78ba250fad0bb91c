-- Per row of "runs", currently filing code and bar of the session: the five metrics.
-- Adding 0 turns a divisor of -0 into +0, so that an infinity takes the numerator's sign.
-- uses: run_values, run_sessions, parsed_bars
SELECT now.run_id, now.run_date, now.code, s.session_date, b.seq AS bar_seq, b.price,
       now.eps, now.bps,
       nullif(b.price / (now.eps + 0), 'NaN') AS per,
       nullif(b.price / (now.bps + 0), 'NaN') AS pbr,
       nullif(now.eps / (now.bps + 0) * 100, 'NaN') AS roe,
       nullif((now.sales - prev.sales) / abs(prev.sales) * 100, 'NaN') AS sales_growth,
       nullif((now.op - prev.op) / abs(prev.op) * 100, 'NaN') AS op_growth,
       (per > 0 AND per <= 20) IS TRUE AS per_ok,
       (pbr > 0 AND pbr <= 3) IS TRUE AS pbr_ok,
       (roe >= 10) IS TRUE AS roe_ok,
       (sales_growth >= 10) IS TRUE AS sales_growth_ok,
       (op_growth >= 10) IS TRUE AS op_growth_ok,
       per_ok AND pbr_ok AND roe_ok AND sales_growth_ok AND op_growth_ok AS passes
FROM run_values now
LEFT JOIN run_values prev
  ON prev.run_id = now.run_id AND prev.code = now.code AND prev.period = 'prior'
LEFT JOIN run_sessions s ON s.run_id = now.run_id
LEFT JOIN parsed_bars b
  ON b.code = now.code AND b.bar_date = s.session_date AND b.received_at <= s.known_at
WHERE now.period = 'current'
