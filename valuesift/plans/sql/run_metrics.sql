-- One row per row of "runs" and code, priced by the code's last bar.
-- uses: run_bar_metrics
SELECT * FROM run_bar_metrics
QUALIFY row_number() OVER (PARTITION BY run_id, code ORDER BY bar_seq DESC) = 1
