-- uses: metric_history
WITH trials AS (
    SELECT run_date, code, k::INT AS k,
           (per > 0 AND per <= 20 + 2 * k AND pbr > 0 AND pbr <= 3 + 0.25 * k AND roe >= 10 - k
            AND sales_growth >= 10 - k AND op_growth >= 10 - k) IS TRUE AS is_match
    FROM (SELECT *, unnest(range(21)) AS k FROM metric_history)
), stops AS (
    SELECT run_date, coalesce(min(k) FILTER (enough), 20) AS final_step, bool_or(enough) AS reached
    FROM (SELECT run_date, k, 10 * count(*) FILTER (is_match) >= count(*) AS enough
          FROM trials GROUP BY run_date, k)
    GROUP BY run_date
)
SELECT run_date, code, min(k) AS entry_step, final_step, reached
FROM trials JOIN stops USING (run_date)
WHERE is_match AND k <= final_step
GROUP BY ALL
